import pytest

from postlytics.operators import warehouse as ops
from postlytics.plans import warehouse as plans
from postlytics.session import run_database, run_folder, stored
from postlytics.sources import files
from postlytics.sources.tables import read_posts
from tests.conftest import assert_same_rows

CASES = [
    ("extract_tweets", plans.EXTRACT_TWEETS_SQL),
    ("extract_places", plans.EXTRACT_PLACES_SQL),
    ("extract_users", plans.EXTRACT_USERS_SQL),
    ("unique_users", plans.UNIQUE_USERS_SQL),
    ("users_by_signup_date", plans.USERS_BY_SIGNUP_DATE_SQL),
    ("append_partition", plans.APPEND_PARTITION_SQL),
    ("ingest_batch", plans.INGEST_BATCH_SQL),
    ("delimited_round_trip", plans.DELIMITED_ROUND_TRIP_SQL),
    ("read_avro_evolved", plans.READ_AVRO_EVOLVED_SQL),
    ("sequencefile_table", plans.SEQUENCEFILE_TABLE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_warehouse_job_matches_sql(spark, sf001, duck, name, sql):
    assert_same_rows(getattr(plans, name)(spark, sf001), duck, sql)


def test_ingest_rerun_replaces_partition(spark, sf001):
    db = run_database(spark, "rerun")
    batch = read_posts(spark, sf001)
    first = {r.table_name: r.rows for r in ops.ingest_batch(batch, db, 7).collect()}
    second = {r.table_name: r.rows for r in ops.ingest_batch(batch, db, 7).collect()}
    assert first == second
    other = {r.table_name: r.rows for r in ops.ingest_batch(batch, db, 8).collect()}
    assert other["tweets"] == first["tweets"]
    assert spark.table(f"{db}.tweets").count() == 2 * first["tweets"]
    assert set(ops.list_tables(spark, db)) == {"tweets", "places", "users", "unique_users"}


def test_texts_like_the_null_marker_survive_delimited_files(spark):
    db, folder = run_database(spark, "marker"), run_folder(spark, "marker")
    rows = [(i, t) for i, t in enumerate(["\\N", None, "", "\\\\N", "\\", "a\\N", '"\x01\n"'])]
    df = spark.createDataFrame(rows, "id long, text string")
    files.write_delimited(df, folder)
    back = files.external_table(spark, f"{db}.texts", df.schema, folder)
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_json_files_load_like_the_posts_they_hold(spark, sf001):
    posts, folder = read_posts(spark, sf001), run_folder(spark, "json-posts")
    posts.write.json(folder)
    loaded = plans.ingest_json_files(spark, folder, run_database(spark, "json"), 7)
    assert sorted(loaded.collect()) == sorted(plans.ingest_batch(spark, sf001).collect())


def test_append_to_a_table_without_partitions(spark, sf001):
    tweets, table = plans.extract_tweets(spark, sf001), f"{run_database(spark, 'flat')}.tweets"
    tweets.limit(0).write.saveAsTable(table)
    for _ in range(2):
        ops.append_partition(tweets, table)
    assert spark.table(table).count() == 2 * tweets.count()


def test_signup_dates_get_one_file_each(spark, sf001):
    users = plans.users_by_signup_date(spark, sf001)
    assert len(users.inputFiles()) == users.select("created_at_date").distinct().count()


@pytest.mark.parametrize("rows", [[("a", 1), ("a", 1), (None, 2), (None, None)], []], ids=["rows", "empty"])
def test_digest_is_taken_while_rows_are_written(spark, rows):
    folder = run_folder(spark, "digest")
    table = stored(spark.createDataFrame(rows, "a string, b int"), f"{folder}/table")
    passing, digest = ops.digest_when_read(table)
    files.write_avro(passing, f"{folder}/avro")
    assert digest() == ops.multiset_digest(table)
    assert digest()[0] == len(rows)

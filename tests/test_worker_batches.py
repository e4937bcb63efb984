import pyarrow as pa

from parley.session import BATCH_SETTING, ship_package


def batch_sizes(spark):
    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes]), pa.array([len(batch)])], ["size", "n"])

    rows = spark.range(0, 6000, 1, 1).selectExpr("repeat('x', 2000) AS text").mapInArrow(measure, "size long, n long").collect()
    assert sum(r.n for r in rows) == 6000
    return [r["size"] for r in rows]


def test_long_texts_reach_workers_a_few_megabytes_at_a_time(spark):
    session = spark.newSession()
    ship_package(session)
    assert max(batch_sizes(session)) < 5 << 20


def test_a_batch_size_of_the_session_stays(spark):
    session = spark.newSession()
    session.conf.set(BATCH_SETTING, "1m")
    ship_package(session)
    assert max(batch_sizes(session)) < 2 << 20

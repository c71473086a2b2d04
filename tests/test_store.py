"""The versioned store: a version is visible only once committed, and appends keep earlier parts."""

import pyspark.sql.types as T

from ledgerline.sources.store import VersionedStore

SCHEMA = T.StructType([T.StructField("x", T.LongType(), True)])


def test_versions_append_and_replace(spark, scratch):
    store = VersionedStore(spark, f"{scratch}/store")
    assert store.latest() is None
    first = store.begin()
    first.write("t", spark.createDataFrame([(1,), (2,)], SCHEMA))
    first.reference("empty", [], SCHEMA)
    assert store.latest() is None
    first.commit({"n": 1})
    second = store.begin()
    second.write("t", spark.createDataFrame([(3,)], SCHEMA), append=True)
    second.write("empty", spark.createDataFrame([(9,)], SCHEMA), append=True)
    pending_reader = store.latest()
    assert pending_reader.version == 0 and pending_reader.read("t").count() == 2
    second.commit({"n": 2})
    latest = store.latest()
    assert latest.version == 1 and latest.meta == {"n": 2}
    assert sorted(r.x for r in latest.read("t").collect()) == [1, 2, 3]
    assert [r.x for r in latest.read("empty").collect()] == [9]
    assert store.snapshot(0).read("empty").count() == 0
    third = store.begin()
    third.write("t", spark.createDataFrame([(7,)], SCHEMA))
    third.commit()
    assert [r.x for r in store.latest().read("t").collect()] == [7]
    assert store.latest().read("empty").count() == 1

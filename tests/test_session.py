from tarmac.session import LISTING_CONF, METHOD_LIMIT_CONF, stored
from tarmac.streaming.jobs import landed_stream


def test_wide_rows_are_compiled_unless_the_session_decides(spark):
    before = spark.conf.get(METHOD_LIMIT_CONF, None)
    try:
        spark.conf.unset(METHOD_LIMIT_CONF)
        assert stored(spark.range(3)).count() == 3
        assert spark.conf.get(METHOD_LIMIT_CONF) == "8000"
        spark.conf.set(METHOD_LIMIT_CONF, "9000")
        stored(spark.range(3))
        assert spark.conf.get(METHOD_LIMIT_CONF) == "9000"
    finally:
        spark.conf.unset(METHOD_LIMIT_CONF)
        if before is not None:
            spark.conf.set(METHOD_LIMIT_CONF, before)


def test_landed_files_are_listed_in_few_tasks_unless_the_session_decides(spark, tmp_path):
    before = spark.conf.get(LISTING_CONF, None)
    try:
        spark.conf.unset(LISTING_CONF)
        landed_stream(spark, str(tmp_path))
        assert spark.conf.get(LISTING_CONF) == "64"
        spark.conf.set(LISTING_CONF, "100")
        landed_stream(spark, str(tmp_path))
        assert spark.conf.get(LISTING_CONF) == "100"
    finally:
        spark.conf.unset(LISTING_CONF)
        if before is not None:
            spark.conf.set(LISTING_CONF, before)

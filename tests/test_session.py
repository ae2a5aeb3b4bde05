"""Session helpers: settings sized from the input, applied only where unset, and the work folder."""

from revlens.session import apply_settings, scale_settings, work_dir


def test_scale_settings_follow_input_size():
    small = scale_settings(1 << 30, cores=8)
    large = scale_settings(100 << 40, cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_apply_settings_keeps_what_the_session_sets(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    apply_settings(spark, {"spark.sql.shuffle.partitions": "999"})
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_work_dir_is_the_checkpoint_folder(spark):
    path = work_dir(spark)
    assert path and path == spark.sparkContext.getCheckpointDir()

"""Session helpers."""

from tessera.session import checkpoint_root, new_run_dir, scale_settings


def test_scale_settings_size_the_shuffle_to_the_input():
    big = scale_settings(100 * 1024 ** 4, cores=4000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409_600
    mid = scale_settings(1024 ** 4, cores=1000)
    assert int(mid["spark.sql.shuffle.partitions"]) == 4096
    assert int(scale_settings(1024 ** 4, cores=4000)["spark.sql.shuffle.partitions"]) == 8000
    small = scale_settings(10 * 1024 ** 2, cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16


def test_run_dirs_live_under_the_checkpoint_folder_and_never_repeat(spark):
    root = checkpoint_root(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)

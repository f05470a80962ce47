"""Settings derived from input size."""

from revpulse.session import sized_conf


def test_sized_conf_scales_and_caps():
    small = sized_conf(10 << 20)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = sized_conf(100 * (1 << 40))
    assert big["spark.sql.shuffle.partitions"] == "100000"
    mid = sized_conf(1 << 40)
    assert mid["spark.sql.shuffle.partitions"] == "4096"
    assert mid["spark.sql.files.maxPartitionBytes"] == str(256 << 20)

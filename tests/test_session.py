"""Session settings for large inputs."""

from postpulse.session import cluster_conf


def test_cluster_conf_enables_adaptive_execution_and_names_the_shared_folder():
    conf = cluster_conf("hdfs:///shared/postpulse", shuffle_partitions=2000)
    assert conf["spark.checkpoint.dir"] == "hdfs:///shared/postpulse"
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert conf["spark.sql.adaptive.coalescePartitions.enabled"] == "true"
    assert conf["spark.sql.shuffle.partitions"] == "2000"
    assert conf["spark.sql.session.timeZone"] == "UTC"
    assert conf["spark.ui.enabled"] == "false"

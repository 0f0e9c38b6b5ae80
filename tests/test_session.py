"""Job folders lie in the session's shared checkpoint folder, one for each run."""

from tallystream.session import job_folder


def test_job_folders_follow_the_session_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    first, second = job_folder(spark, "count-window"), job_folder(spark, "count-window")
    assert first.startswith(configured) and second.startswith(configured) and first != second

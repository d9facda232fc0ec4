"""Tests for cloning Spark sessions."""

from wakeline.session import get_session, clone_session


def test_cloned_session_inherits_config_when_application_option_is_set_after_startup(
    spark,
):
    parent_session = get_session(
        settings={"spark.executor.memory": "3g", "wakeline.example": "kept"}
    )
    cloned_session = clone_session(
        parent_session, {"spark.sql.shuffle.partitions": "7"}
    )
    assert (
        cloned_session.conf.get("wakeline.example"),
        cloned_session.conf.get("spark.sql.shuffle.partitions"),
    ) == ("kept", "7")

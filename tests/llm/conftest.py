import pytest


@pytest.fixture(scope="session")
def spark(spark):
    """A session with few shuffle partitions, sized for these small test datasets."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    return session


@pytest.fixture
def cramped_spark(spark, monkeypatch):
    """A session with broadcasting disabled and a very small Arrow batch size."""
    monkeypatch.setattr("lapsewise.llm.frames.BROADCAST_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return session


@pytest.fixture(params=["spark", "cramped_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)

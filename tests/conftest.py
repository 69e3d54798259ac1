import os
import tempfile

import pytest

from tripyard.session import build_session, shared_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[*]",
        app_name="tripyard-tests",
        shuffle_partitions=8,
        extra={"spark.sql.ansi.enabled": "true"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tripyard-tests-")
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark):
    """A new folder under the session's shared folder, for one test."""
    root = shared_dir(spark)
    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix="test-", dir=root)

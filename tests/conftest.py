import tempfile

import pytest

from matchlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="matchlake-ckpt-")
    session = build_session(
        master="local[*]",
        app_name="matchlake-tests",
        shuffle_partitions=8,
        checkpoint_dir=checkpoint,
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()

import os

import pytest

from transitlens.session import local_session


def tables_dir(scale: str) -> str:
    """Folder of the landed tables at a scale ('sf0.001', 'sf0.01', 'sf0.1'
    or 'odd'), under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(app_name="transitlens-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()

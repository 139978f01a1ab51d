import os
from pathlib import Path

import pytest

from tradelens.session import local_session


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(app="tradelens-tests", cores=4,
                            **{"spark.sql.shuffle.partitions": "8",
                               "spark.checkpoint.dir": str(tmp_path_factory.mktemp("ckpt"))})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = data_root() / "odd"
    if not path.exists():
        path = data_root().parent / "odd"
    return str(path)

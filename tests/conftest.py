from __future__ import annotations

import os
import tempfile

import pytest

from eventwide.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app="eventwide-tests", shuffle_partitions=4,
                      extra={"spark.ui.showConsoleProgress": "false"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="eventwide-tests-")
        s.conf.set("spark.checkpoint.dir", folder)
        s.sparkContext.setCheckpointDir(folder)
    yield s


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


def rows(df, *cols):
    """Collected rows as sorted tuples (of the given columns, or all)."""
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)

import tempfile

import pytest

from kinora.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="kinora-test-ckpt-")
    s = build_session("kinora-tests", master="local[4]", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": ckpt,
                             "spark.driver.memory": "4g",
                             "spark.sql.ansi.enabled": "true"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="kinora-test-")

import os

import pytest

from caixaforte.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = str(tmp_path_factory.mktemp("checkpoints"))
    s = build_session("local[4]", app="caixaforte-tests", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def sf_odd(data_dir):
    return f"{data_dir}/odd"

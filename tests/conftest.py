import os

import pytest

from curbline.session import build_session, local_settings
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = local_settings(cores=4, memory="4g") | {
        # Results must not depend on the time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Tests run many tiny jobs, too short to amortize the cost of the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("curbline tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    return samples.write_dataset(
        data_dir,
        samples.EDGE_CASE_TRIPS,
        samples.EDGE_CASE_RIDES,
        samples.EDGE_CASE_MESSAGES,
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def zones(spark):
    return samples.zones(spark)

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from grantscope.session import build_session
from tests.awkward_tables import EdgeCaseTables
from tests.builders import deliver


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "grantscope-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Disable the C2 JIT compiler: it would use half the CPU without speeding up hundreds of small jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with a UTC offset and DST to catch code that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_rows():
    return EdgeCaseTables(seed=1).build()


@pytest.fixture(scope="session")
def awkward_folder(spark, awkward_rows, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in awkward_rows.items():
        deliver(data_dir, table_name, rows)
    return str(data_dir)


@pytest.fixture(scope="module")
def side_by_side(request):
    """Yield a function that submits ``run_case`` to a thread pool for each selected case of a parametrised test.

    Small jobs spend most of their time waiting, so they benefit from running concurrently.
    """
    with ThreadPoolExecutor(max_workers=5) as pool:

        def submit_cases(test_func, run_case):
            selected = [
                item for item in request.session.items if item.function is test_func
            ]
            return {
                case: pool.submit(run_case, case)
                for item in selected
                for case in item.callspec.params.values()
            }

        yield submit_cases
        pool.shutdown(cancel_futures=True)

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from entrylens.runtime import build_session, release_scratch
from entrylens.sources.files import Location
from entrylens.sources.table import Table
from tests.awkward_site import EdgeCaseSite
from tests.checking import Site, Stopped


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[4]", conf)
    yield session
    release_scratch(session)


@pytest.fixture(scope="session")
def shop() -> Site:
    """Provide a typical web shop dataset, including dirty data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the data set sf0.01")
    return Site(str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> Site:
    """Provide an edge-case dataset with many nulls, ties, duplicates and invalid values."""
    return Site(EdgeCaseSite(seed=1).write_to(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(params=["shop", "awkward"])
def site(request: pytest.FixtureRequest) -> Site:
    return request.getfixturevalue(request.param)


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf: dict[str, str | None] = {}

    def override(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_before_publishing(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Inject a one-time job failure after a load's files are written but before they are committed."""
    original_commit = Table._commit

    def inject_failure(table_name: str, after_loads: int = 0) -> None:
        remaining_commits = iter(range(after_loads))

        def commit_or_fail(table: Table, *args: object) -> None:
            if (
                table.path.endswith(table_name)
                and next(remaining_commits, None) is None
            ):
                monkeypatch.setattr(Table, "_commit", original_commit)
                raise Stopped(table_name)
            original_commit(table, *args)

        monkeypatch.setattr(Table, "_commit", commit_or_fail)

    return inject_failure


@pytest.fixture
def stop_after_renames(monkeypatch: pytest.MonkeyPatch) -> Callable[[int], None]:
    """Inject a one-time job failure after a given number of file or directory renames."""
    original_move_to = Location.move_to

    def inject_failure(num_renames: int) -> None:
        remaining_renames = iter(range(num_renames))

        def move_or_fail(location: Location, path: str) -> None:
            if next(remaining_renames, None) is None:
                monkeypatch.setattr(Location, "move_to", original_move_to)
                raise Stopped(path)
            original_move_to(location, path)

        monkeypatch.setattr(Location, "move_to", move_or_fail)

    return inject_failure

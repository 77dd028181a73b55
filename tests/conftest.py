import itertools
import os

import pytest

from orbitgauge.operators.extraction import Extraction
from orbitgauge.operators.joins import MAX_BROADCAST_BYTES_KEY
from orbitgauge.operators.slicing import GROUP_ROWS_SETTING
from orbitgauge.session import build_session
from orbitgauge.sources.files import Folder
from orbitgauge.sources.scratch import materialize
from tests import hostile_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with daylight saving to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(samples_dir):
    return os.path.join(samples_dir, "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir(samples_dir):
    return os.path.join(samples_dir, "sf0.1")


@pytest.fixture(scope="session")
def hostile_data_dir(data_dir, tmp_path_factory):
    return hostile_tables.build(data_dir, tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="module")
def stored_datasets():
    """Cache each distinct dataset so it is computed only once per test module."""
    original_dataset, cache = Extraction.dataset, {}

    def get_cached_dataset(extraction, **options):
        tables = (
            extraction.element_sets,
            extraction.space_objects,
            extraction.launch_list,
            extraction.ignored_objects,
        )
        settings = (
            extraction.start,
            extraction.end,
            extraction.deep_space,
            extraction.strict,
            *options.items(),
        )
        cache_key = (*(table.semanticHash() for table in tables), *settings)
        if cache_key not in cache:
            cache[cache_key] = materialize(original_dataset(extraction, **options))
        return cache[cache_key]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Extraction, "dataset", get_cached_dataset)
        yield


@pytest.fixture
def tiny_slices(spark):
    """Treat any group of more than five rows as oversized."""
    spark.conf.set(GROUP_ROWS_SETTING, "5")
    yield
    spark.conf.unset(GROUP_ROWS_SETTING)


@pytest.fixture(params=["whole groups", "sliced groups"])
def either_grouping(request):
    """Run a test on both the default code path and the code path for oversized groups."""
    if request.param == "sliced groups":
        request.getfixturevalue("tiny_slices")


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins for all tables whose size scales with the input."""
    threshold_keys = ("spark.sql.autoBroadcastJoinThreshold", MAX_BROADCAST_BYTES_KEY)
    for key in threshold_keys:
        spark.conf.set(key, "-1")
    yield
    for key in threshold_keys:
        spark.conf.unset(key)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that simulates a crash in the n-th commit from now, after its data is written."""
    original_publish = Folder.publish_text

    def inject_failure(number: int = 1):
        call_counter = itertools.count(1)

        def publish_or_fail(folder, name, text):
            if next(call_counter) == number:
                raise InterruptedError("stopped by the test")
            original_publish(folder, name, text)

        monkeypatch.setattr(Folder, "publish_text", publish_or_fail)

    return inject_failure

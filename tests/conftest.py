import pytest
from pyspark.sql import SparkSession

from tests.events import get_event_log_conf
from tests.odd_rows import write_fuzzed_copy
from tests.support import append_feed_rows, sample_dir
from zonelake.lake import Lake
from zonelake.schemas import RAW_TABLES
from zonelake.session import build_session
from zonelake.sources.tables import TableSource
from zonelake.vocabulary import Term, Vocabulary

TERMS = (
    Term("addiction", "substance abuse"),
    Term("alcoholusedisorders", "substance abuse"),
    Term("anxiety", "anxiety", tag_rank=2),
    Term("anxietydisorders", "anxiety"),
    Term("depression", "depression", tag_rank=1),
    Term("drugusedisorders", "substance abuse"),
    Term("mental health", "mental health"),
    Term("parkinson", "parkinson", in_stream=False, tag_rank=4),
    Term("phobia", "anxiety"),
    Term("ptsd", "anxiety", tag_rank=3),
    Term("substance abuse", "substance abuse"),
)
PLACES = (
    {"place": "georgia", "place_kind": "country", "continent": "Asia"},
    {"place": "georgia", "place_kind": "state", "continent": "North America"},
    {"place": "spain", "place_kind": "country", "continent": "Europe"},
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        # Use a time zone with DST to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Prevent tasks from importing the package from the working directory, as on a cluster.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.log.level": "ERROR",
        **get_event_log_conf(tmp_path_factory.mktemp("events")),
    }
    return build_session(local_cores=4, settings=settings)


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_sample(sample, tmp_path_factory) -> str:
    fuzzed_dir = tmp_path_factory.mktemp("odd")
    write_fuzzed_copy(sample, fuzzed_dir)
    return str(fuzzed_dir)


@pytest.fixture(scope="module", params=["sample", "odd_sample"])
def tables(request) -> str:
    """Parametrize tests over the sample dataset and its fuzzed copy."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def vocabulary() -> Vocabulary:
    return Vocabulary(TERMS)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Create an empty lake whose source has a small vocabulary, a few places and empty feeds."""
    raw_dir = tmp_path / "raw"
    seed_rows = {"disorder_terms": [term._asdict() for term in TERMS], "places": PLACES}
    for table in RAW_TABLES:
        append_feed_rows(raw_dir, table, seed_rows.get(table, []))
    return Lake.under(str(tmp_path / "lake"), TableSource(spark, str(raw_dir)))


@pytest.fixture
def feed(lake):
    """Return a function that appends rows to one of the lake's raw feeds."""
    return lambda table, *rows: append_feed_rows(lake.source.folder, table, rows)

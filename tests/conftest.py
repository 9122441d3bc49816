import os
import tempfile

import duckdb
import pytest

from ledgerwise.session import build_session
from ledgerwise.sources.tables import TABLE_NAMES

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="ledgerwise-tests", shuffle_partitions=4,
                            extra={"spark.ui.showConsoleProgress": "false",
                                   "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="lw-wh-")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lw-ckpt-"))
    yield session
    session.stop()


def data_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def duck_connection(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*TABLE_NAMES, "events"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con

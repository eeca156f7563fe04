import datetime as dt
from pathlib import Path

import pytest

from staywise import config
from staywise.plans.batch import plan_load
from staywise.streaming.load import StreamingBookingLoad
from staywise.streaming.workbooks import WorkbookStream, stream_workbook_folder
from tests.helpers import tables
from tests.workbook_writer import write_xlsx

HEADER = ["booking_id", "property_id", "check_in", "check_out", "num_guests", "revenue", "currency"]
STAY = ["P1", dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 4), 2, 300, "ZAR"]


@pytest.fixture(scope="module")
def workbooks(tmp_path_factory):
    """Made-up workbooks: ids return in later ones, some cells are blank, and one sheet has a blank row."""
    ids = [["a", "b", "b"], ["c", None, "a"], [" c ", "d", None]]
    folder = tmp_path_factory.mktemp("workbooks")
    for i, names in enumerate(ids):
        rows = [[name, *STAY] for name in names]
        rows.insert(2, [None] * len(HEADER))
        write_xlsx(str(folder / f"{i}.xlsx"), HEADER, rows)
    return folder


def _rows(df):
    return sorted(map(str, df.collect()))


def test_workbooks_of_a_folder(spark, scratch, workbooks):
    raw = tables(spark, [])
    load = StreamingBookingLoad(raw.properties, raw.fx, f"{scratch}/out")
    WorkbookStream(load, f"{scratch}/stream").run_available(stream_workbook_folder(spark, str(Path(workbooks))))
    assert sorted(r["booking_id"] or "" for r in load.modelled(spark).collect()) == ["a", "b", "c", "d"]

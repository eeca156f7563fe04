"""Work that several passes need is done once."""

from staywise import config
from staywise.operators import analysis, cleaning, enrich
from staywise.plans import layout
from tests.helpers import booking, counted, tables


def _modelled(spark, n):
    raw = tables(spark, [booking(row, booking_id=str(row)) for row in range(2, 2 + n)])
    return enrich.transform_bookings(cleaning.clean_bookings(raw.bookings), cleaning.clean_properties(raw.properties),
                                     cleaning.clean_fx(raw.fx))


def test_partitioned_write_computes_its_rows_once(spark, scratch):
    modelled, computed = counted(_modelled(spark, 10))
    layout.write_partitioned_bookings(modelled, scratch)
    assert layout.read_partitioned_bookings(spark, scratch).select(*config.MODELLED_COLUMNS).count() == 10
    assert computed.value == 10


def test_anomaly_scores_compute_their_rows_once(spark):
    raw = tables(spark, [booking(row, booking_id=str(row), revenue="300" if row < 30 else "3000") for row in range(2, 31)])
    cleaned = cleaning.clean_bookings(raw.bookings)
    accepted, computed = counted(enrich.with_revenue_zar(enrich.with_fx_rate(cleaned, cleaning.clean_fx(raw.fx))))
    scores = {r["sheet_row"]: r["anomaly_score"] for r in analysis.booking_anomaly_scores(accepted).collect()}
    assert len(scores) == 29 and max(scores, key=scores.get) == 30
    assert computed.value == 29

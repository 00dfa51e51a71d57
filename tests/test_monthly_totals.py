import datetime as dt

from aerotally.plans.routes.monthly_totals import MonthlyRouteTotals
from aerotally.sources.files import snapshot_flight_files
from tests.support import rows, write_lines


def test_ingests_each_file_once_regardless_of_name(spark, tmp_path):
    for name, delay in (("autumn", 10), ("spring.txt", 20), ("winter 9", 60)):
        write_lines(
            tmp_path / "inbox" / name,
            [f"4,2008-02-28,AA,1,CMI,ORD,0700,0,0800,{delay}"],
        )
    snapshot = snapshot_flight_files(spark, str(tmp_path / "inbox"))
    totals = MonthlyRouteTotals(spark, str(tmp_path / "totals"))
    for flight_count, mean_delay in ((2, 15.0), (3, 30.0)):
        totals.add_delivery(snapshot, max_files=2)
        actual = totals.read().select("month", "new_flights", "mean_arr_delay")
        assert rows(actual) == [(dt.date(2008, 2, 1), flight_count, mean_delay)]

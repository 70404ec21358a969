from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import evaluate, create_df, ledger, line, rows
from tillbook.functions import dates
from tillbook.operators.cleaning import clean_sales, parse_invoice_date
from tillbook.sources.binding import bind_sales
from tillbook.sources.tables import read_table


def test_iso_dates_are_parsed_strictly(spark):
    valid_dates = {
        "2020-02-29": datetime(2020, 2, 29),
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
        "2021-12-31T23:59:59": datetime(2021, 12, 31, 23, 59, 59),
        "1582-10-10": datetime(1582, 10, 10),
    }
    invalid_dates = [
        *(
            None,
            "",
            "2021",
            "2021-02-29",
            "0000-01-01",
            "2021-1-05",
            "2021-01-5 ",
            " 2021-01-05",
            "2021-01-05\n",
        ),
        *(
            "2021-01-05T",
            "2021-01-05 10:00",
            "2021-01-05 24:00:00",
            "2021-01-05 23:59:60",
            "2021-01-05t10:00:00",
        ),
        *(
            "2021-01-05T10:00:00Z",
            "2021-01-05 10:00:00.5",
            "+2021-01-05",
            "２０２１-01-05",
            "today",
        ),
    ]
    assert evaluate(spark, "string", valid_dates, dates.parse_iso) == list(
        valid_dates.values()
    )
    assert evaluate(spark, "string", invalid_dates, dates.parse_iso) == [None] * len(
        invalid_dates
    )


def test_format_punctuation_is_matched_literally(spark):
    texts = ["21.08.2021T09:05", "21x08x2021T09:05"]
    parsed = evaluate(
        spark,
        "string",
        texts,
        lambda text: dates.parse_format(text, "dd.MM.yyyyTHH:mm"),
    )
    assert parsed == [datetime(2021, 8, 21, 9, 5), None]


@pytest.mark.parametrize(
    "date_format", ["d MMM yyyy", "yyyy-MM", "yyyy-MM-dd-dd", "yy-MM-dd"]
)
def test_rejects_unsupported_formats(spark, date_format):
    with pytest.raises(ValueError, match="Unsupported date format"):
        dates.parse_format(F.col("text"), date_format)


def test_strict_mode_reports_unparseable_date_and_accepts_nulls(spark):
    assert rows(
        parse_invoice_date(ledger(spark, [line(day=None)]), strict=True), "invoice_date"
    ) == [(None,)]
    with pytest.raises(Exception, match="Unreadable invoice date: '2023-02-30'"):
        parse_invoice_date(
            ledger(spark, [line(), line(day="2023-02-30")]), strict=True
        ).collect()


def test_calendar_keys_across_year_boundaries(spark):
    days = [
        date(year, 12, 27) + timedelta(days=offset)
        for year in range(2018, 2027)
        for offset in range(10)
    ]
    keys_df = create_df(spark, "day date", [(day,) for day in days]).select(
        dates.iso_year("day"),
        dates.iso_week("day"),
        dates.week_start("day"),
        dates.weekday_name(F.weekday("day")),
    )
    assert rows(keys_df) == [
        (*day.isocalendar()[:2], day - timedelta(day.weekday()), f"{day:%A}")
        for day in days
    ]

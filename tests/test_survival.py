"""The closing curve of ten leads, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from clickledger.operators import survival

START = dt.datetime(2023, 6, 1, 12)


def after(days):
    return START + dt.timedelta(days=days)


def test_ten_leads(spark):
    # lead, days from creation to: the first state, the second; the second's status.
    second = [("a", 2, 142), ("b", 2.9, 143), ("c", 5, 142), ("d", 5, 5), ("e", 9, 143)]
    rows = []
    for lead, days, status in second:
        rows += [(lead, after(0), after(days), START, 1, "group"), (lead, after(days), None, START, status, "group")]
    rows += [("f", after(0), None, START, 1, "group"),                # open until the end, ten days later
             ("g", after(0), after(4), START, 1, "group"),            # deleted while open
             ("h", after(0), None, after(8), 1, "group"),             # created two days before the end
             ("i", after(-1), None, START, 142, "group"),             # closed before it was created
             ("j", after(0), None, None, 142, "group")]               # no creation time
    history = spark.createDataFrame(rows, "lead_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
                                          "created_at timestamp_ntz, status_id int, learning_format string")
    found = [tuple(r)[1:] for r in survival.closing_curve(history, after(10)).orderBy("day").collect()]
    # Ages: i 0; a, b, h 2; g 4; c 5; e 9; d, f 10.
    open_0, open_2 = 8 / 9, 8 / 9 * 6 / 8
    open_5 = open_2 * 3 / 4
    sold = [1 / 9, 1 / 9 + open_0 / 8, 1 / 9 + open_0 / 8 + open_2 / 4]
    assert found == [(0, 9, 1, 0, pytest.approx(open_0), pytest.approx(sold[0])),
                     (2, 8, 1, 1, pytest.approx(open_2), pytest.approx(sold[1])),
                     (5, 4, 1, 0, pytest.approx(open_5), pytest.approx(sold[2])),
                     (9, 3, 0, 1, pytest.approx(open_5 * 2 / 3), pytest.approx(sold[2]))]
    assert survival.closing_curve(history.limit(0), None).count() == 0

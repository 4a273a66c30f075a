"""Versions from dated records, in any order of arrival, against a plain computation."""

import random

from ledgerline.plans.member_jobs import DATABASE, UPDATE_COLUMNS, take_in_batches


def plain_history(records, dates):
    by_day = {}
    for record in records:
        day = dates.get(record[6])
        if day:
            held = by_day.setdefault(record[0], {})
            held[day] = max(held.get(day, record[1:6]), record[1:6], key=lambda r: [(v is not None, v or "") for v in r])
    rows = set()
    for key, versions in by_day.items():
        days = sorted(versions)
        for day, following in zip(days, [*days[1:], None]):
            rows.add((key, *versions[day], day, following, "0" if following else "1"))
    return rows


def test_any_order_of_arrival_gives_the_same_history(spark):
    # Made-up customers, with repeated days, missing values, changes of letter case and dates that do not exist.
    dates = {"1/2/2024": "2024-01-02", "2024-01-02": "2024-01-02", "12/31/2023": "2023-12-31", "2025-05-24": "2025-05-24",
             "2/30/2024": None, "": None, None: None}
    draw = random.Random(5)
    records = [(draw.choice(["a", "A", "b", "c "]), draw.choice([None, "", "Ann", "Zoé"]), draw.choice(["x", None]),
                "1", "s", "j", draw.choice(list(dates))) for _ in range(80)]
    schema = ", ".join(f"{c} string" for c in [*UPDATE_COLUMNS, "Start_Date"])
    want = plain_history(records, dates)
    refused = {r for r in records if not dates[r[6]]}
    for attempt in range(2):
        table = f"{DATABASE}.dated_{attempt}_{draw.getrandbits(60)}"
        draw.shuffle(records)
        for part in (records[:30], records[20:], records[:5], []):
            history = take_in_batches(spark, spark.createDataFrame(part, schema), table, f"{table}_rejects")
        got = [tuple(str(v) if name in ("Start_Date", "End_Date") and v else v for name, v in r.asDict().items())
               for r in history.collect()]
        assert len(got) == len(want) and set(got) == want
        rejects = [tuple(r) for r in spark.table(f"{table}_rejects").collect()]
        assert len(rejects) == len(refused) and set(rejects) == refused

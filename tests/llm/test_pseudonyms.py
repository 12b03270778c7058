"""Pseudonyms of single values: format, validity, and different values staying apart."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from bootlane.llm.pseudonyms import feistel, pseudonymise


def test_feistel_permutes(spark):
    """Every array of digits has an image of its own, for even and odd lengths."""
    for radices in ([7, 11], [3, 10, 4], [5]):
        count = 1
        for r in radices:
            count *= r
        digits, left = [], F.col("id")
        for r in radices:
            digits.append((left % r).cast("int"))
            left = F.floor(left / r)
        images = spark.range(count).select(feistel(F.array(*digits), F.array(*map(F.lit, radices)), "k").alias("v")).collect()
        assert len({tuple(r.v) for r in images}) == count
        assert all(0 <= x < r for row in images for x, r in zip(row.v, radices))


def test_formats_and_links(spark):
    # All personal data here is made up for the test.
    long_name = "a" * 70
    texts = [
        "mail jo.doe7@example.com or call +1 (202) 555-1015, born 1987-02-28", "again jo.doe7@example.com",
        "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "from 10.0.0.1 not 10.0.0.999, id 123-45-6789",
        f"{long_name}@example.com", None, "", "no data, 12 apples",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r.doc_id: r for r in pseudonymise(docs, "k").collect()}
    assert [rows[i].n_replaced for i in range(len(texts))] == [3, 1, 1, 2, 1, 0, 0, 0]
    shape = r"mail [a-z]{2}\.[a-z]{3}\d@example\.com or call \+1 \(\d{3}\) \d{3}-\d{4}, born 19\d\d-\d\d-\d\d"
    assert re.fullmatch(shape, rows[0].text) and rows[0].text != texts[0]
    assert rows[1].text.split()[1] == rows[0].text.split()[1] != "jo.doe7@example.com"
    card = re.fullmatch(r"card (4\d{3}(?: \d{4}){3}), not 4111 1111 1111 1112", rows[2].text)[1]
    digits = [int(c) for c in card.replace(" ", "")][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"from (\d+\.){3}\d+ not 10\.0\.0\.999, id \d{3}-\d\d-\d{4}", rows[3].text)
    assert re.fullmatch(r"[a-z]{70}@example\.com", rows[4].text) and rows[4].text != texts[4]
    assert [rows[i].text for i in (5, 6, 7)] == texts[5:]


def replaced(spark, texts: list[str]) -> list[tuple[str, int]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [(r.text, r.n_replaced) for r in pseudonymise(docs, "k").orderBy("doc_id").collect()]


def test_equal_numbers_stay_linked_however_they_are_grouped(spark):
    # All numbers here are made up for the test.
    cards = ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"]
    phones = ["+12025551015", "+1 (202) 555-1015", "+1 202 555 1015", "+1.202.555.1015", "(202) 555-1015"]
    rows = replaced(spark, cards + phones)
    for old, new in ((cards, rows[:3]), (phones, rows[3:])):
        assert all(n == 1 and re.sub(r"\d", "0", text) == re.sub(r"\d", "0", o) for o, (text, n) in zip(old, new))
        digits = {re.sub(r"\D", "", text)[-10 if old is phones else 0:] for text, _ in new}
        assert len(digits) == 1 and digits.isdisjoint({"4111111111111111", "2025551015"})


def test_national_phone_numbers_and_spelled_dates(spark):
    # All numbers and dates here are made up for the test.
    phones = ["(202) 555 1015", "202 555 1015", "030 1234567", "(030) 1234567", "020 7946 0958", "06 12 34 56 78", "06.12.34.56.78",
              "044 123 45 67", "0171/1234567", "612 34 56 78"]
    dates = ["28.02.1987", "28/02/1987", "02/28/1987", "28-02-1987", "1987-02-28"]
    others = ["31.02.1987", "13/13/1987", "02139-4307", "1.2.3", "030 12345", "05-2011"]
    rows = replaced(spark, [f"on {x}, then" for x in phones + dates + others] + ["03/04/1987", "3.4.1987"])
    for old, (text, n) in zip(phones + dates, rows):
        assert n == 1 and old not in text and re.sub(r"\d", "0", text) == re.sub(r"\d", "0", f"on {old}, then")
    days = [re.findall(r"\d+", text) for text, _ in rows[len(phones):len(phones) + len(dates)]]
    assert len({(d[2], d[1], d[0]) for d in (days[0], days[1], [days[2][1], days[2][0], days[2][2]], days[3], days[4][::-1])}) == 1
    assert 12 < int(days[0][0]) <= 31 and 1 <= int(days[0][1]) <= 12
    assert rows[len(phones + dates):-2] == [(f"on {x}, then", 0) for x in others]
    day, month, year = map(int, rows[-2][0].split("/"))
    assert day <= 12 and month <= 12 and rows[-1] == (f"{day}.{month}.{year}", 1)


def test_address_with_very_many_parts(spark):
    """A made-up address of 50,000 domain parts is one address, not the end of the session."""
    text = "write to a@b" + ".b" * 50_000 + " or c@d.org"
    found = pseudonymise(spark.createDataFrame([(1, text)], "doc_id long, text string"), "key").first()
    assert found.n_replaced == 2 and "c@d.org" not in found.text

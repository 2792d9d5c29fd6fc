import datetime
import re

from gleaner.llm.pseudonyms import KEY_SETTING, document_pseudonyms, pseudonymise, session_key

SCHEMA = "doc_id long, text string, found string"
# Made-up personal data for the test; the card number is a public test number.
TEXT = ("Call +1 (988) 555-2485 or mail bo.42@mail8.example.com, card 4111 1111 1111 1111 or 4111111111111111.\n"
        "From 70.123.182.155 on 2019-02-28, not 2019-02-30, 300.1.2.3, 1.2.3.4.5, 4111111111111112 or v1.2.")


def luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        total += sum(divmod(int(digit) * (1 + place % 2), 10))
    return total % 10 == 0


def run(spark, rows, secret="k"):
    return {r.doc_id: r for r in pseudonymise(spark.createDataFrame(rows, SCHEMA), secret).collect()}


def test_values_keep_their_format_and_stay_linked(spark):
    got = run(spark, [(1, TEXT, "x"), (2, "again 70.123.182.155 and 4111111111111111", None), (3, None, None), (4, "", None), (5, "é" * 60_000, None)])
    new = got[1].text
    phone, mail, spaced, card, address, date = re.search(
        r"^Call (\+1 \(\d{3}\) \d{3}-\d{4}) or mail (\w+)@mail8\.example\.com, card (\d{4} \d{4} \d{4} \d{4}) or (\d{16})\.\n"
        r"From ([\d.]+) on (\d{4}-\d\d-\d\d), not 2019-02-30, 300\.1\.2\.3, 1\.2\.3\.4\.5, 4111111111111112 or v1\.2\.$", new).groups()
    assert got[1].n_values == 6 and phone not in TEXT and mail not in TEXT and address not in TEXT
    assert luhn(card) and card != "4111111111111111" and spaced.replace(" ", "") == card
    assert datetime.date.fromisoformat(date) and all(int(o) < 256 for o in address.split("."))
    assert got[2].text == f"again {address} and {card}"
    assert got[3].text is None and (got[4].text, got[5].text) == ("", "é" * 60_000) and got[5].n_values == 0
    assert run(spark, [(1, TEXT, "x")], "other")[1].text != new
    assert pseudonymise(spark.createDataFrame([], SCHEMA), "k").count() == 0


def test_telephone_numbers_of_all_countries_and_dates_with_times(spark):
    # Made-up numbers for the test.
    phones = ["+44 20 7946 0958", "+49 30 1234567", "+33 1 23 45 67 89", "+34 612 345 678", "+33.1.23.45.67.89", "+49 (30) 123-4567",
              "+351212345678", "+1 988 555 2485", "+1 (988) 555-2485"]
    others = ["4111 1111 1111 1111", "2019-02-28", "70.123.182.155"]
    rows = [(n, f"Call {p}, or", None) for n, p in enumerate(phones)]
    rows += [(100 + n, f"{phones[n % 2]} {other}", None) for n, other in enumerate(others * 2)]
    rows += [(200, "born 1984-05-01T10:00 or 1984-05-01", None), (201, "+1234567 or +1234567890123456 or 1984-05-01-7", None)]
    got = run(spark, rows)
    for n, phone in enumerate(phones):
        new = got[n].text[5:-4]
        country = re.match(r"\+(1|33|34|44|49|351)", phone)[0]
        assert new != phone and new.startswith(country) and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", phone)
        assert got[n].n_values == 1
    assert got[7].text[8:].replace(" ", "") == re.sub(r"[ ()-]", "", got[8].text[8:])
    for n in range(6):
        assert got[100 + n].n_values == 2 and got[100 + n].text.startswith(got[n % 2].text[5:-4])
    day, same = re.fullmatch(r"born (\S{10})T10:00 or (\S{10})", got[200].text).groups()
    assert day == same != "1984-05-01" and got[201].n_values == 0


def test_different_values_stay_different(spark):
    days = [str(datetime.date(1999, 1, 1) + datetime.timedelta(n)) for n in range(800)]
    hosts = [f"10.0.{n // 200}.{n % 200}" for n in range(800)]
    new = run(spark, [(1, " ".join(days), None), (2, " ".join(hosts), None)])
    assert len(set(new[1].text.split())) == len(set(new[2].text.split())) == 800


def test_given_documents(spark, sf001):
    old = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    personal = re.compile(r"\+1 \(\d{3}\) \d{3}-\d{4}|[\w.]+@[\w.]+\.com|\b\d{16}\b")
    for r in document_pseudonyms(spark, sf001).collect():
        for value in personal.findall(old[r.doc_id] or ""):
            assert (value in r.text) == (value.isdigit() and not luhn(value))
        assert r.n_values or r.text == old[r.doc_id]


def test_keys_are_never_public(spark):
    before = spark.conf.get(KEY_SETTING, None)
    spark.conf.unset(KEY_SETTING)
    first = session_key(spark)
    assert len(first) == 64 and session_key(spark) == first
    spark.conf.unset(KEY_SETTING)
    assert session_key(spark) != first
    spark.conf.set(KEY_SETTING, "own")
    assert session_key(spark) == "own"
    spark.conf.set(KEY_SETTING, before) if before else spark.conf.unset(KEY_SETTING)


def test_many_short_mailboxes_stay_apart(spark):
    # Made-up addresses.
    got = run(spark, [(n, f"m{n}@mail.example.com", None) for n in range(20_000)])
    assert len({r.text for r in got.values()}) == 20_000 and all(len(r.text.split("@")[0]) == 20 for r in got.values())

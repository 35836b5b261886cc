"""Generate a small synthetic test dataset dominated by ties and edge cases.

Timestamps fall on a coarse grid or one microsecond off it, prices differ by exactly two or five
percent, one hot key has a third of the quotes, and values and files are malformed in every known way.
"""

import json
import random
import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from tests.support import (
    append_to_table,
    at,
    make_inbox_file,
    make_message,
    quote,
    make_record,
    uuid_to_datetime,
    make_uuid,
)

COINS = (
    "HOT",
    "BBB",
    "bbb",
    " CCC ",
    "Ξ",
    "Ａ",
    "\U0001d400",
    "D\tD",
    "E",
    "F",
    "G",
    "H",
    "TINY",
    "VAST",
)
PRICE_SCALES = {
    "TINY": Decimal("1e-12"),
    "VAST": Decimal("1e9"),
    "BBB": Decimal("0.001"),
}
PRICE_LEVELS = (50, 95, 100, 100, 100, 100, 102, 105, 200)
MALFORMED_VALUES = (
    None,
    "",
    " ",
    "N/A",
    " N/A ",
    "--",
    "$0.00",
    "€1,20",
    "<0.01",
    "#4",
    "$1,20",
    "1\n",
    "$1.",
    "٣",
    "$5\xa0",
)
MALFORMED_JSON = (
    None,
    "",
    " ",
    "null",
    "42",
    '"{}"',
    "[]",
    "[{}]",
    "{}",
    "{} {}",
    "{'Rank': '1'}",
    '{"Rank": "1", "Na',
)


def make_quotes(rng, count, days, first_day=0):
    quotes = []
    for serial in range(count):
        coin = "HOT" if rng.random() < 1 / 3 else rng.choice(COINS)
        event_time = at(
            days=first_day + rng.randrange(days),
            hours=rng.choice((0, 0, 1, 2, 4, 22, 23, 23)),
            minutes=rng.choice((0, 0, 0, 5, 10, 30, 55)),
            microseconds=rng.choice((0, 0, 0, 0, 1, -1)),
        )
        price = (
            rng.choice(PRICE_LEVELS)
            * PRICE_SCALES.get(coin, Decimal(1))
            * rng.choice([1] * 60 + [1000])
        )
        fields = quote(
            event_time,
            coin,
            "$1.00" if coin == "E" else f"${price:,f}",
            serial,
            collector=rng.choice((1, 1, 0xABCDEF)),
            coin_rank=rng.choice(
                ("1", "1", "2")
                if coin == "HOT"
                else ("0", "1", "20", "020", "21", "1000", "1001")
            ),
            coin_name=rng.choice(
                ("Shared", coin)
                if coin in "FG"
                else (coin, f' "{coin}"\\ ', "G" * (coin == "H"))
            ),
            market_cap=rng.choice(
                ("$1.5B", "$1,500M", "$2T", "$0", "$7K", "$12.25", "$3B", "$40M")
            ),
            volume_24h=rng.choice(
                ("$0", "$1,000", "$1000", "$1K", "$2,000", "$3,000", "$4,000")
            ),
            change_1h=rng.choice(("0", "-0.00", "0.1", "-0.1", "0.1001", "1,000.5")),
            change_24h=rng.choice(("0", "2", "-2", "2.000000000001", "4", "3", "-7")),
        )
        if rng.random() < 0.2:
            fields[rng.choice([name for name in fields if name != "uuid"])] = (
                rng.choice(MALFORMED_VALUES)
            )
        quotes.append(fields)
    return quotes


def with_noncanonical_uuids(rng, quotes):
    def pick_uuid_variant(uuid):
        version_4 = f"{uuid[:14]}4{uuid[15:]}"
        pre_epoch_time = datetime(1969, 12, 31, 23, 59, 59, 5, UTC)
        format_variants = (
            uuid.upper(),
            f"{{{uuid}}}",
            f"urn:uuid:{uuid}",
            uuid.replace("-", ""),
            f"{{{uuid}",
            f"{uuid}\n",
        )
        return rng.choice(
            (
                *format_variants,
                version_4,
                make_uuid(pre_epoch_time, collector=rng.getrandbits(48)),
            )
        )

    return [
        (
            fields | {"uuid": pick_uuid_variant(fields["uuid"])}
            if rng.random() < 0.08
            else fields
        )
        for fields in quotes
    ]


def with_duplicates(rng, rows):
    all_rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 40
    return rng.sample(all_rows, len(all_rows))


def as_stored(fields):
    timestamp = uuid_to_datetime(fields["uuid"]).strftime("%Y-%m-%d %H:%M:%S")
    amounts = {
        name: fields[name] and re.sub(r"(?a)[\W_]", " ", fields[name])
        for name in ("price", "market_cap", "volume_24h")
    }
    return fields | amounts, timestamp


def make_messages(rng, quotes):
    timestamped_quotes = list(
        zip(
            with_noncanonical_uuids(rng, quotes),
            (uuid_to_datetime(fields["uuid"]) for fields in quotes),
        )
    )
    corrections = [
        (fields | {rng.choice(("price", "volume_24h")): "$102"}, event_time)
        for fields, event_time in timestamped_quotes[::9]
    ]
    malformed_payloads = (
        *MALFORMED_JSON,
        b"\xff\xfe\x00",
        json.dumps(
            make_record(
                quote(
                    at(),
                    coin_rank=7,
                    change_1h=1.5,
                    coin_name={"a": [1, True]},
                    price="$3",
                )
            )
            | {"Tags": []}
        ),
        json.dumps(
            {
                "symbol": "lower",
                "Rank": None,
                "": "1",
                "é\n": False,
                "Symbol": "N/A",
                "uuid": make_uuid(at()),
            }
        ),
    )
    messages, offset = [], 65_500
    for payload, event_time in with_duplicates(
        rng,
        timestamped_quotes
        + corrections
        + [(payload, at()) for payload in malformed_payloads],
    ):
        offset += rng.choice((1, 1, 1, 2, 64, 5_000))
        sent_at = event_time + timedelta(
            seconds=rng.choice((-1, 0, 0, 1.5, 600, 600.000001, 90_000))
        )
        messages.append(
            make_message(
                offset,
                payload,
                rng.choice((0, 0, 0, 1, 7)),
                sent_at,
                rng.choice((b"1", b"10", b"2", None)),
            )
        )
    return [*messages, make_message(0, None, partition=9, key=None)]


def make_inbox(rng, quotes):
    files = []
    for file_id, fields in enumerate(quotes):
        records = with_noncanonical_uuids(
            rng,
            [
                fields,
                *rng.choices(quotes, k=rng.randrange(3)),
                fields | {"price": "$9"},
            ],
        )
        name = (
            rng.choice(("", "copy of ", "É", "_", ".", "../"))
            + f"{rng.randrange(10**6)}-{file_id}.json"
        )
        files.append(
            make_inbox_file(
                file_id,
                records,
                name,
                rng.choice(("a", "a", "b/c", "")),
                uuid_to_datetime(fields["uuid"]),
            )
        )
    malformed_texts = (
        *MALFORMED_JSON,
        "[][]",
        "[{}, null]",
        "[{}, 1]",
        '["{}"]',
        '[{"Rank": 3, "Extra": {"x": null}}, {}]',
        "[{}",
    )
    files += [
        make_inbox_file(-i, text) for i, text in enumerate(malformed_texts, start=1)
    ]
    edge_case_names = ("output.json", "1.JSON", "1.json.tmp", "notes.txt")
    return files + [
        make_inbox_file(2**62 + i, quotes[:2], name)
        for i, name in enumerate(edge_case_names)
    ]


def make_lake(rng, quotes):
    lines = [text for text in MALFORMED_JSON if text is not None]
    for fields, timestamp in map(as_stored, quotes):
        extra_fields = rng.choice(
            (
                {},
                {},
                {"Page": 1, "Wait": 2, "Ok": True},
                {"Wait": 2.0, "Tags": ["x"], "Origin": {"n": 1}},
            )
        )
        record = (
            make_record(fields)
            | {"dates": timestamp[:10], "hours": rng.choice((timestamp[11:], None))}
            | extra_fields
        )
        lines.append(
            json.dumps(
                {key: value for key, value in record.items() if value is not None}
            )
        )
    lines += [
        '{"Rank": 5, "Page": null, "Empty": null, "Mixed": 1, "Huge": 9223372036854775808, "price": "lower"}',
        '{"Mixed": "1", "Price": "123456789012345 1", "Market Cap": " 3 1 B", "Volume": " 1  000"}',
        '{"Price": "1 1234567890123", "Market Cap": " 12 345 678 901 234 123456789012T", "Volume": "7K"}',
    ]
    lines = with_duplicates(rng, lines)
    file_texts = [
        None,
        "",
        *("\n".join(lines[start::20]) + "\n" * (start % 3) for start in range(20)),
    ]
    return [
        {
            "file_id": i,
            "file_name": f"part-{i}.json",
            "written_at": at(),
            "is_committed": i != 5,
            "file_text": text,
        }
        for i, text in enumerate(file_texts)
    ]


def make_history(rng, quotes):
    rows = []
    for fields, timestamp in map(as_stored, quotes):
        start_date = rng.choice(
            [timestamp] * 30
            + [
                None,
                "",
                "2025-02-30 00:00:00",
                "2025-03-25T00:00:00",
                "2025-3-25 00:00:00",
                " ",
            ]
        )
        rows.append(
            fields
            | {
                "quote_dates": timestamp[:10],
                "quote_hours": timestamp[11:],
                "start_date": start_date,
            }
        )
    rows += [row | {"price": rng.choice((None, " 0 5", "9"))} for row in rows[::7]] + [
        {}
    ]
    return [
        row | {"end_date": " ", "is_current": "Y"} for row in with_duplicates(rng, rows)
    ]


def write_edge_case_tables(data_dir, seed=1):
    rng = random.Random(seed)
    archived_quotes = make_quotes(rng, 2_500, days=14, first_day=-4)
    live_quotes = make_quotes(rng, 500, days=3)
    append_to_table(
        data_dir,
        "raw_quotes",
        with_duplicates(rng, with_noncanonical_uuids(rng, archived_quotes)),
    )
    append_to_table(
        data_dir,
        "quote_messages",
        make_messages(
            rng, live_quotes[100:] + [quote(at(), "HOT", "$1"), quote(at(1), "E", "$2")]
        ),
    )
    append_to_table(data_dir, "inbox_files", make_inbox(rng, live_quotes[80:140]))
    append_to_table(data_dir, "lake_files", make_lake(rng, live_quotes[:110]))
    return append_to_table(
        data_dir, "history_rows", make_history(rng, live_quotes[10:200])
    )

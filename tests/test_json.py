"""Compare request and message parsing with Python's JSON parser. Malformed inputs are synthetic."""

import json
import random
import re
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from ledgerline.operators.messages import (
    ALL_FIELDS,
    REQUIRED_FIELDS,
    decode_envelope,
    encode_envelope,
)
from ledgerline.operators.requests import (
    REQUEST_FIELDS,
    compute_schema_drift,
    validate_requests,
)
from ledgerline.schemas import REQUEST, TRANSACTION
from tests.support import (
    START,
    assert_tables_equal,
    frame,
    message,
    to_records,
    transaction,
    to_sorted_tuples,
)

BODY = '{"account_id": "ACC-1", "amount": 12.50, "transaction_type": "deposit", "description": "x"}'
EDGE_CASE_TEXTS = [
    "",
    " padded ",
    'say "hi"\\',
    "two\nlines\r\t",
    "Поповнення 😀",
    "null",
    None,
]


def parse_object(text: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(
            text or "", parse_float=str, parse_int=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def to_text(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def parse_integer(text: str | None) -> int | None:
    is_integer = re.fullmatch(r"[+-]?[0-9]+", text or "")
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def parse_money(text: str | None) -> Decimal | None:
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text or ""):
        return None
    try:
        amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return amount if abs(amount) < 10**8 else None


def parse_timestamp(text: str | None) -> datetime | None:
    if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", text or ""):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=UTC)
    except ValueError:
        return None


def reference_validate_request(body: str | None) -> tuple[str | None, dict]:
    if (payload := parse_object(body)) is None:
        return "malformed", {}
    fields = {name: to_text(payload.get(name)) for name in REQUEST_FIELDS}
    amount = parse_money(fields["amount"])
    checks = {
        "missing_account": fields["account_id"] is None,
        "missing_amount": fields["amount"] is None,
        "bad_amount": amount is None,
        "bad_type": fields["transaction_type"]
        not in ("deposit", "withdraw", "transfer"),
    }
    if reason := next((name for name, failed in checks.items() if failed), None):
        return reason, {}
    currency = "USD" if fields["currency"] is None else fields["currency"]
    return None, {**fields, "amount": amount, "currency": currency}


def reference_validate_message(text: str | None) -> tuple[str | None, dict]:
    if (envelope := parse_object(text)) is None:
        return "malformed", {}
    if envelope.get("action") != "create":
        return "unknown_action", {}
    data = envelope["data"] if isinstance(envelope.get("data"), dict) else {}
    fields = {name: to_text(data.get(name)) for name in ALL_FIELDS}
    fields["id"] = parse_integer(fields["id"])
    fields.update(
        amount=parse_money(fields["amount"]),
        created_at=parse_timestamp(fields["created_at"]),
    )
    if any(fields[name] is None for name in REQUIRED_FIELDS):
        return "bad_data", {}
    return None, fields


def generate_mutations(text: str, count: int) -> list[str]:
    """Return copies of `text` with up to two characters deleted, inserted or replaced."""
    rng = random.Random(len(text))
    mutations = []
    for _ in range(count):
        mutated = text
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(mutated) + 1)
            inserted = rng.choice(["", *'"\\{}[],: \n\t09e.-nZ'])
            mutated = (
                mutated[:position] + inserted + mutated[position + rng.randrange(2) :]
            )
        mutations.append(mutated)
    return mutations


def make_invalid_json_objects(text: str) -> list[str | None]:
    suffixes = [" x", "]", "]}", ",", ",{}", text, ',{"_seal":"0"}]}', " // note"]
    return [
        None,
        "",
        "null",
        "7",
        f"[{text}]",
        text.replace('"', "'"),
        *[text + s for s in suffixes],
    ]


def append_json_member(text: str, member: str, depth: int = 1) -> str:
    return f"{text[:-depth]}, {member}{text[-depth:]}"


def test_request_validation_matches_strict_parser(spark):
    members = [
        '"amount": "7.005"',
        '"amount": 1.00499999999999999999',
        '"amount": 1e400',
        '"amount": NaN',
        '"amount": null',
        '"amount": -0',
        '"account_id": 1.50',
        '"account_id": null',
        '"currency": null',
        '"currency": ""',
        '"Currency": "GBP"',
        '"transaction_type": "Deposit"',
        '"description": true',
        r'"description": "\"amount\": 3"',
        '"_error": "x", "_seal": {}',
    ]
    bodies = [
        f" \n{BODY}\r\n",
        "{}",
        *make_invalid_json_objects(BODY),
        *generate_mutations(BODY, 1500),
    ]
    bodies += [append_json_member(BODY, member) for member in members]
    results = to_records(
        validate_requests(frame(spark, {"body": "string"}, [(b,) for b in bodies]))
    )
    assert len(results) == len(bodies)
    assert len({result["reason"] for result in results}) == 6
    for result in results:
        reason, fields = reference_validate_request(result["body"])
        expected = {
            "body": result["body"],
            "reason": reason,
            **dict.fromkeys(REQUEST_FIELDS),
        }
        assert result == {**expected, **fields}


@pytest.mark.parametrize("fields", [ALL_FIELDS, ("id",)], ids=["all fields", "id only"])
def test_message_decoding_matches_strict_parser(spark, fields):
    plain = message(42, description="rent")
    escaped = message(43, description='a"b\\c\x01')
    data = json.dumps(json.loads(plain)["data"])
    envelope_members = [
        '"action": "update"',
        '"data": 5',
        '"data": null',
        f'"data": {json.dumps(data)}',
    ]
    data_members = [
        '"id": "+7"',
        '"id": 7.0',
        '"id": 9223372036854775808',
        '"amount": 1.5e2',
        '"x": [{}]',
    ]
    payloads = [plain, escaped, json.dumps(json.loads(plain), indent=1, sort_keys=True)]
    payloads += [
        *make_invalid_json_objects(plain),
        *generate_mutations(plain, 2000),
        *generate_mutations(escaped, 1000),
    ]
    payloads += [append_json_member(plain, member) for member in envelope_members]
    payloads += [append_json_member(plain, member, depth=2) for member in data_members]
    payloads += [
        append_json_member(plain, f'"data": 5, "data": {data}'),
        plain.replace("01-01T", "02-30T"),
    ]
    input_df = frame(spark, {"text": "string"}, [(payload,) for payload in payloads])
    results = to_records(decode_envelope(input_df, "text", fields))
    assert len(results) == len(payloads)
    for result in results:
        reason, values = reference_validate_message(result["text"])
        expected = {name: values.get(name) for name in fields}
        assert result == {"text": result["text"], "reason": reason, **expected}


def test_preserves_nested_json_and_resolves_escaped_keys(spark):
    members = [
        '"description":{"amount": 5, "fee": 1.50}',
        '"description" :\n[ "]", {"a":[1E2 ,{}]}, "\\"," ]\t',
        r'"\u0061mount":1.0049999999999999999',
    ]
    bodies = [
        (n, START, append_json_member(BODY, member)) for n, member in enumerate(members)
    ]
    requests = frame(spark, REQUEST, bodies)
    assert to_sorted_tuples(
        validate_requests(requests).select("request_id", "amount", "description")
    ) == [
        (0, Decimal("12.50"), '{"amount": 5, "fee": 1.50}'),
        (1, Decimal("12.50"), '[ "]", {"a":[1E2 ,{}]}, "\\"," ]'),
        (2, Decimal("1.00"), "x"),
    ]
    data_as_string = json.dumps(json.dumps(json.loads(message(2))["data"]))
    payloads = [
        append_json_member(message(1), '"description":{"data":"x","id":7}', depth=2),
        rf'{{"action":"create","d\u0061ta":{data_as_string}}}',
    ]
    decoded = decode_envelope(
        frame(spark, {"text": "string"}, [(p,) for p in payloads]), "text"
    )
    assert to_sorted_tuples(decoded.select("reason", "description")) == [
        (None, '{"data":"x","id":7}'),
        ("bad_data", None),
    ]


def test_envelope_round_trip(spark):
    rows = [
        transaction(
            n,
            account_id=text or "",
            currency=text,
            description=text,
            amount=Decimal(-n),
        )
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    transactions = frame(spark, TRANSACTION, rows)
    messages = encode_envelope(transactions).select("record_value")
    assert_tables_equal(
        decode_envelope(messages, "record_value").select(*TRANSACTION), transactions
    )


def test_long_escaped_string_is_parsed_without_truncation(spark):
    description = 'é"\\\n' * 200_000
    requests = frame(spark, REQUEST, [(1, START, message(7, description=description))])
    for field, value in {"id": 7, "description": description}.items():
        assert to_sorted_tuples(
            decode_envelope(requests, "body", [field]).select(field)
        ) == [(value,)]
    assert to_sorted_tuples(compute_schema_drift(requests).select("value_kind")) == [
        ("object",),
        ("string",),
    ]


def test_schema_drift_infers_types_from_json_syntax(spark):
    bodies = [
        '{"a": 1, "b": "1", "c": "{", "d": {"a": true}, "e": [], "f": null, "g": false, "": 1e999}',
        r'{"a": "first", "a": -2, "q\"": "\\"}',
        "{}",
        "{}",
        '{"a": 1} trailing',
        None,
    ]
    requests = frame(
        spark, REQUEST, [(n, START, body) for n, body in enumerate(bodies)]
    )
    assert [row[1:] for row in to_sorted_tuples(compute_schema_drift(requests))] == [
        ("", "number", 1, 0.25),
        ("a", "number", 2, 0.5),
        ("b", "string", 1, 0.25),
        ("c", "string", 1, 0.25),
        ("d", "object", 1, 0.25),
        ("e", "array", 1, 0.25),
        ("f", "null", 1, 0.25),
        ("g", "boolean", 1, 0.25),
        ('q"', "string", 1, 0.25),
    ]

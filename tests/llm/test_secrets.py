"""Tests for secret detection. All credentials in this module are fake."""

import hashlib
import random
import string
import time

import pytest

from tests.llm.support import documents
from tests.support import assert_same_rows
from tripflow.llm import jobs

HEX = "0123456789abcdef" * 2
SECRET_VALUE = "9fK2!x#77q"
PEM_KEY = (
    "-----BEGIN MADE UP KEY-----\nbm90IGEga2V5\nanVzdCB0ZXh0\n-----END MADE UP KEY-----"
)

CASES = [
    ('API_KEY": "abcd1234"', [("assign", "abcd1234")]),
    ("token=abc1234", [("literal", "abc1234")]),
    (f"token = '{HEX}'", [("assign", HEX), ("hex", HEX)]),
    (f"{HEX[1:]} {HEX}0g", [("hex", f"{HEX}0")]),
    ("AKIA123456789012 AKIA12345678901", [("access", "AKIA123456789012")]),
    ("toKen=abcdefgh", []),
    ("token: secret: abcdefghij", []),
    (f'db.passphrase = "{SECRET_VALUE}"', [("literal", SECRET_VALUE)]),
    (f"const signingKey: string = `{SECRET_VALUE}`;", [("literal", SECRET_VALUE)]),
    (f"config['pwd'] => '{SECRET_VALUE}'", [("literal", SECRET_VALUE)]),
    (f"export DB_PASS={SECRET_VALUE}", [("literal", SECRET_VALUE)]),
    (f"run --client-key {SECRET_VALUE} --verbose", [("literal", SECRET_VALUE)]),
    (f"<Password>{SECRET_VALUE}</Password>", [("literal", SECRET_VALUE)]),
    (
        f"url = postgres://app:{SECRET_VALUE.replace('#', '')}@db.example/main",
        [("literal", SECRET_VALUE.replace("#", ""))],
    ),
    (f'link = "server=db;pwd={SECRET_VALUE};port=1"', [("literal", SECRET_VALUE)]),
    (f'k = "{SECRET_VALUE}"', []),
    (
        f'k = "{SECRET_VALUE}"\nj = k\nconnect(user="me", pwd=j)',
        [("constant", SECRET_VALUE)],
    ),
    (f'K="{SECRET_VALUE}"\nAUTH_PASS=${{K}}', [("constant", SECRET_VALUE)]),
    ('a = "9fK2"\npwd = a + "!x#77q"', [("constant", "9fK2"), ("literal", "!x#77q")]),
    (f'k = "{SECRET_VALUE}"\nk = read()\npwd = k', []),
    ('pwd = os.environ["DB_PWD_1"]\npwd = "<your value>"\npwd = "********"', []),
    (
        f'pwd_file = "{SECRET_VALUE}"\npublic_key = "{SECRET_VALUE}"\nif pwd == "{SECRET_VALUE}"',
        [],
    ),
    ("DB_PASS=SuperSecretValue\nDB_USER=someone", [("literal", "SuperSecretValue")]),
    (
        "login:\n  passphrase: CorrectHorseBattery  # old",
        [("literal", "CorrectHorseBattery")],
    ),
    ("WORD=CorrectHorseBattery\nDB_PASS=$WORD", [("constant", "CorrectHorseBattery")]),
    ("<pwd>CorrectHorseBattery</pwd>", [("literal", "CorrectHorseBattery")]),
    (
        "pwd = user_password\npwd = settings.word\nlogin(pwd=something)\npwd: string\nPass: mountains.",
        [],
    ),
    (
        f'pwd = """{SECRET_VALUE}"\nand more"""',
        [("literal", f'{SECRET_VALUE}"\nand more')],
    ),
    (f'private_key = "{PEM_KEY}\n"', [("literal", PEM_KEY)]),
    (f"private_key={PEM_KEY}", [("literal", PEM_KEY)]),
    (
        f"private_key = '{SECRET_VALUE}\n{SECRET_VALUE}'",
        [("literal", f"{SECRET_VALUE}\n{SECRET_VALUE}")],
    ),
    (
        f"a:\n  private_key: |\n    {SECRET_VALUE}\n\n    {SECRET_VALUE}\n  port: 1",
        [("literal", f"{SECRET_VALUE}\n\n    {SECRET_VALUE}")],
    ),
    (
        'curl -H "Authorization: Bearer made.up.Token-77"',
        [("literal", "made.up.Token-77")],
    ),
    ("Authorization: Bearer $UNKNOWN\nAuthorization: Bearer <yours>", []),
    (f'pwd = ("{SECRET_VALUE}")', [("literal", SECRET_VALUE)]),
    (
        'pwd = (\n  "9fK2"\n  "!x#77q"\n)\n"prose"',
        [("literal", "9fK2"), ("literal", "!x#77q")],
    ),
    (f'pwd: Optional[dict[str, str]] = "{SECRET_VALUE}"', [("literal", SECRET_VALUE)]),
    (f'pwd: str | None = "{SECRET_VALUE}"', [("literal", SECRET_VALUE)]),
    ('pwd = "9fK2"\npwd += "!x#7"', [("constant", "9fK2"), ("literal", "!x#7")]),
    (
        f'<add key="pwd" value="{SECRET_VALUE}"/><add key="colour" value="{SECRET_VALUE}"/>',
        [("literal", SECRET_VALUE)],
    ),
    (
        "- name: DB_PASS\n  value: CorrectHorseBattery",
        [("literal", "CorrectHorseBattery")],
    ),
    ("The key: patience. A pass: mountains, mostly.", []),
]


def brute_force_matches(text: str) -> list[tuple[str, int, int]]:
    """Return matches for the assign, access and hex patterns using a character-by-character scan."""

    def skip_chars(pos: int, charset: str, max_chars: int = len(text)) -> int:
        return pos + min(len(text[pos:]) - len(text[pos:].lstrip(charset)), max_chars)

    def match_assignment(pos: int) -> tuple[int, int] | None:
        for keyword in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            operator_pos = skip_chars(skip_chars(pos + len(keyword), "\"'", 1), " ")
            if text[pos:].lower().startswith(keyword) and text[
                operator_pos : operator_pos + 1
            ] in (":", "="):
                start = skip_chars(skip_chars(operator_pos + 1, " "), "\"'", 1)
                return start, skip_chars(
                    start, string.ascii_letters + string.digits + "+/_.=-"
                )

    def match_access_key(pos: int) -> tuple[int, int] | None:
        return (
            (pos, skip_chars(pos, string.ascii_uppercase + string.digits))
            if text.startswith("AKIA", pos)
            else None
        )

    findings = []
    matchers = [
        ("assign", match_assignment, 8),
        ("access", match_access_key, 16),
        ("hex", lambda i: (i, skip_chars(i, HEX)), 32),
    ]
    for kind, match, min_length in matchers:
        pos = 0
        while pos < len(text):
            start, end = match(pos) or (0, 0)
            findings += [(kind, start, end)] * (end - start >= min_length)
            pos = end if end > start else pos + 1
    return sorted(findings, key=lambda finding: finding[1])


def test_report_hashes_pattern_matches_and_lists_all_findings(spark, tmp_path):
    documents(
        spark, [(1, f"token={HEX} pwd='{SECRET_VALUE}'"), (2, None)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    pattern_spans = "assign:0:38,hex:6:38"
    expected = [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},literal:44:54",
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
    assert_same_rows(jobs.secret_findings(spark, str(tmp_path)), expected)


def test_report_lists_full_match_spans_sorted_by_start_offset(spark, tmp_path):
    cases = [
        ('😀\0 "Api_Key" : "abcd1234"', (1, 0, 0), "assign:4:24"),
        ("my_token=AKIA123456789012", (1, 1, 0), "assign:3:25,access:9:25"),
        (f"{HEX}apikey={HEX}", (1, 0, 2), "hex:0:33,assign:32:71,hex:39:71"),
        (
            "token=short\r\nPASSWD:abcdefgh secret=abcdefgh",
            (2, 0, 0),
            "assign:13:28,assign:29:44",
        ),
    ]
    documents(spark, enumerate(text for text, _, _ in cases)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]
    assert_same_rows(jobs.secret_findings(spark, str(tmp_path)), expected)

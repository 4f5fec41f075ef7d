"""Tests of secret detection and redaction. All credentials here are fake."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from seismark.llm import secrets
from seismark.llm.secrets import find_secrets, redact_secrets, find_sensitive_literals
from tests.llm.corpus import documents
from tests.support import records, collect_tuples

HEX_SECRET = "0123456789abcdef" * 2


def detect_literals(text):
    return [
        (text[finding.start : finding.end], finding.name)
        for finding in find_sensitive_literals(text)
        if finding.score >= 0.5
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('db_pwd = "hunter2!x"', [("hunter2!x", "db_pwd")]),
        ('a = "Zq8$kk31"\nb = a\nclientSecret = b', [("Zq8$kk31", "clientSecret")]),
        (
            'head = "sk-9fA"; API_KEY = head + "77Qz!"',
            [("sk-9fA", "API_KEY"), ("77Qz!", "API_KEY")],
        ),
        ('x = "Zq8$kk31"\nx = read()\npassword = x', []),
        (
            'auth_token = "9fA3"\nauth_token += "Lk2#q"',
            [("9fA3", "auth_token"), ("Lk2#q", "auth_token")],
        ),
        ('{"user": "ann", "private_key": "MIIE$v0Qa"}', [("MIIE$v0Qa", "private_key")]),
        ("db:\n  passphrase: c0rrect!horse\n", [("c0rrect!horse", "passphrase")]),
        ("export K=Zq8#kk31\nexport DB_PASS=${K}", [("Zq8#kk31", "DB_PASS")]),
        ("settings['secret'] = 'p@ss\\'w0rd'", [("p@ss\\'w0rd", "secret")]),
        ('password: str = "Zq8$kk31"', [("Zq8$kk31", "password")]),
        ('connect(host="db1", passwd="Zq8$kk31")', [("Zq8$kk31", "passwd")]),
        ("pwd= 'Zq8$kk31'", [("Zq8$kk31", "pwd")]),
        (
            "signing_key: c2Vj+mV0/2tleQ1x9A==",
            [("c2Vj+mV0/2tleQ1x9A==", "signing_key")],
        ),
        ('password_file = "/run/Secrets/db1"', []),
        ('password = "<your password>"; token = "xxxxxxxx"; secret = "${VAULT}"', []),
        ('password = os.environ["DB_PASSWORD1"]', []),
        ('if password == "Zq8$kk31":', []),
        ("Here is the secret: patience, and a compass = 12345678.", []),
    ],
)
def test_parses_assignments_and_propagates_constants(text, expected):
    assert detect_literals(text) == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('#define WIFI_PASS "Zq8$kk31"', [("Zq8$kk31", "WIFI_PASS")]),
        ('# define K "Zq8$kk31"\nconst char *secret = K;', [("Zq8$kk31", "secret")]),
        ('#define K "Zq8$kk31"\nString secret = K;', [("Zq8$kk31", "secret")]),
        ("ARG K=Zq8#kk31\nENV DB_PASSWORD ${K}", [("Zq8#kk31", "DB_PASSWORD")]),
        (
            "<db><user>ann</user><password>\n Zq8$kk31 </password></db>",
            [("Zq8$kk31", "password")],
        ),
        ('<add key="ApiKey" value="Zq8$kk31"/>', [("Zq8$kk31", "ApiKey")]),
        (
            'pem = """\nMIIE$v0Qa\nZq8$kk31\n"""\nsecret = pem',
            [("MIIE$v0Qa", "secret"), ("Zq8$kk31", "secret")],
        ),
        (
            "tls:\n  private_key: |\n    MIIE$v0Qa\n  host: Db1!main\n",
            [("MIIE$v0Qa", "private_key")],
        ),
        ('sample = """\npwd = "Zq8$kk31"\n"""', [("Zq8$kk31", "pwd")]),
        ("<secret>Be patient, and keep at it for 10 years.</secret>", []),
        (
            "#define PASSWORD_LENGTH 12345678\n#define TOKEN \n<password>${VAULT}</password>",
            [],
        ),
        ('secret = """\nZq8$kk31 and the string never ends', []),
    ],
)
def test_parses_macros_markup_and_multiline_values_as_assignments(text, expected):
    assert detect_literals(text) == expected


def test_repeated_self_concatenation_does_not_grow_exponentially():
    assert detect_literals('a = "Zq8$kk31"\n' + "a = a + a\n" * 500 + "secret = a") == [
        ("Zq8$kk31", "secret")
    ]


def test_tokenizer_matches_reference_regex():
    pattern = re.compile(
        r"""(?<!\w)[rbuRBU]?("{3}|'{3}|["'`])((?:\\.|(?!\1)[^\\\n])*+)\1"""
        r"""|([=!<>]=+|:=|=>|\+=|[^\s"'`=:;,+(){}\[\]<>]+|\S|\n)"""
    )
    rng = random.Random(0)
    fragments = [
        '"',
        '"',
        "'",
        '"""',
        "`",
        "\\",
        "\n",
        " ",
        "r",
        "key",
        "=",
        "+",
        ":",
        ";",
        "(",
    ]
    for text in ("".join(rng.choices(fragments, k=30)) for _ in range(3000)):
        expected = [
            (match[match.lastindex], match.start(match.lastindex))
            for match in pattern.finditer(text)
        ]
        assert [
            (token.text, token.start) for token in secrets._tokenize(text)
        ] == expected


def test_detects_long_base64_value_without_truncation():
    key = "".join(random.Random(0).choices("ABCxyz019+/", k=9000)) + "=="
    assert detect_literals(f"signing_key: {key}\n") == [(key, "signing_key")]


@pytest.mark.parametrize(
    ("head", "unit", "found_in_each"),
    [
        ("author ", r"\"ab\"", 0),
        ("author ", r'\"""ab', 0),
        ("author = ", "a1b2c3d4e5f6g7h8+", 0),
        ("", 'secret += "Zq8$kk31"\n', 1),
        ("", 'x = x + "Zq8$kk31"; secret = x\n', 1),
    ],
)
def test_scan_time_scales_linearly_with_text_length(head, unit, found_in_each):
    cpu_seconds = []
    for count in (2000, 32_000):
        start_time = time.process_time()
        assert (
            len(detect_literals(f'{head}{unit * count}(\npwd = "Zq8$kk31"'))
            == 1 + found_in_each * count
        )
        cpu_seconds.append(time.process_time() - start_time)
    assert cpu_seconds[1] < 5 * 16 * cpu_seconds[0]


def find_baseline_spans(text, whole_matches=False):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assignment_pattern, re.IGNORECASE, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 0, 16),
        ("hex", "[0-9a-f]+", 0, 0, 32),
    ]
    findings = [
        (match.start(0 if whole_matches else group), priority, kind, match.end(group))
        for priority, (kind, pattern, flags, group, min_length) in enumerate(patterns)
        for match in re.finditer(pattern, text or "", flags | re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def test_baseline_findings_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "ToKen",
        "toKen",
        "api_key",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "AKIA",
        "ABCDEF123456",
        HEX_SECRET,
        HEX_SECRET[:9],
        "x",
    ]
    corpus = {
        doc_id: "".join(rng.choices(fragments, k=rng.randrange(60)))
        for doc_id in range(400)
    }
    corpus |= {-1: None, -2: "é" * 3_000_000 + f" token='{HEX_SECRET}'"}
    for row in records(find_secrets(documents(spark, corpus)).drop("text")):
        spans = [
            (secret["kind"], secret["start"], secret["end"])
            for secret in row["secrets"]
        ]
        assert [span for span in spans if span[0] != "literal"] == find_baseline_spans(
            corpus[row["doc_id"]]
        )


def test_redaction_masks_overlapping_findings_once(spark):
    rows = [
        (1, f'é token = "{HEX_SECRET}" and pwd = "Zq8$kk31".'),
        (1, "clean"),
        (None, None),
    ]
    redacted_df = redact_secrets(
        documents(spark, rows).withColumns(
            {"secrets": F.lit(0), "_findings": F.lit("mine")}
        )
    )
    assert collect_tuples(
        redacted_df, "doc_id", F.col("secrets.kind"), "redacted_text", "_findings"
    ) == [
        (1, [], None, "mine"),
        (
            1,
            ["assign", "hex", "literal"],
            'é token = "[SECRET]" and pwd = "[SECRET]".',
            "mine",
        ),
        (None, [], None, "mine"),
    ]
    assert collect_tuples(find_secrets(documents(spark, {})), "secrets") == []

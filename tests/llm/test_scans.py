"""Tests for PII and secret detection against reference regular expressions.

All addresses, numbers and credentials in this file are fake test values.
"""

import random
import re
import string
from functools import partial

import pytest

from quayside.llm import personal_data, secret_samples, secret_scan
from tests.llm.support import make_corpus, random_text
from tests.support import final_plan, make_df, rows


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match):
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


def assert_base_spans(spark, scan, rules, fragments):
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1_500)]
    seen_kinds = set()
    for doc_id, spans in rows(scan(make_corpus(spark, list(enumerate(texts))))):
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in rules.items()
            for match in re.finditer(pattern, texts[doc_id])
            if is_valid(match)
        ]
        base_spans = [span[:3] for span in spans if span.kind in rules]
        assert base_spans == sorted(expected, key=lambda span: span[1]), texts[doc_id]
        seen_kinds.update(span[0] for span in base_spans)
    assert seen_kinds == set(rules)


def collect_spans(spark, scan, texts):
    spans_by_id = dict(rows(scan(make_corpus(spark, list(enumerate(texts))))))
    return [
        [
            (span.kind, text[span.start : span.end], span.score)
            for span in spans_by_id[doc_id]
        ]
        for doc_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def find_secrets(spark):
    rng = random.Random(2)
    documents = make_corpus(
        spark, [(n, random_text(rng, 30)) for n in range(400)] + [(None, None)]
    )
    model = secret_scan.train_randomness_model(
        secret_samples.build_labelled_samples(documents)
    )
    return partial(secret_scan.find_secrets, model=model)


def test_base_pii_spans_match_reference_patterns(spark):
    fragments = [*"@..  -+_(😀é\n٣", "a", "x@y.z"]
    fragments += ["0", "18", "255", "256", "1.2", "0042", "4242", "+44"]
    assert_base_spans(spark, personal_data.find_personal_data, PII_RULES, fragments)


def test_base_secret_spans_match_reference_patterns(spark, find_secrets):
    fragments = [
        *"=: \"'😀\n",
        "token",
        "ToKen=",
        "to\u212aen=",
        "Api_Key",
        "passwd:",
        "secret",
    ]
    fragments += ["AKIA", "AKIA", "Q7ZX4M2", "deadbeef", "01234"]
    assert_base_spans(spark, find_secrets, SECRET_RULES, fragments)


def test_validates_checksums_and_adjusts_scores_for_context(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32": [("iban", "GB82 WEST 1234 5698 7654 32", 0.8)],
        "IBAN: DE89370400440532013000.": [("iban", "DE89370400440532013000", 1.0)],
        "IBAN: DE88370400440532013000.": [],
        "4111 1111 1111 1111": [("card", "4111 1111 1111 1111", 0.7)],
        "Visa 4111-1111-1111-1111": [("card", "4111-1111-1111-1111", 1.0)],
        "4111111111111111 (tracking)": [("card", "4111111111111111", 0.4)],
        "Visa 4111111111111112": [],
        "4111111111111111 12 2030": [("listed_card", "4111111111111111", 0.6)],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.3)],
        "SSN 123-45-6789": [("ssn", "123-45-6789", 0.7)],
        "SSN 000-45-6789": [],
        "part 123-45-6789": [],
        "call (212) 555-0142": [("local_phone", "(212) 555-0142", 0.6)],
        "recall (212) 555-0142": [],
        "call" + " " * 50 + "(212) 555-0142": [],
        "call +1 (212) 555-0142": [("phone", "+1 (212) 555-0142", 0.9)],
    }
    assert collect_spans(spark, personal_data.find_personal_data, list(cases)) == list(
        cases.values()
    )


def test_detects_held_out_random_strings_and_ignores_identifiers(spark, find_secrets):
    rng = random.Random(3)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    ]
    alphabets += [
        secret_scan.ALPHABET,
        "0123456789ABCDEF",
        string.ascii_lowercase + string.digits,
    ]
    keys = ["".join(rng.choices(alphabet, k=32)) for alphabet in alphabets * 40]
    identifiers = [
        *(
            "getCustomerShippingAddress",
            "MAXIMUM_RETRY_ATTEMPTS_ALLOWED",
            "internationalization",
        ),
        *(
            "AbstractSingletonProxyFactoryBean",
            "src/main/resources/templates",
            "README_" * 4,
        ),
        *("spark-sql-adaptive-enabled", "Donaudampfschifffahrtsgesellschaft", "-" * 40),
        *("convert_utf16_to_utf8_string", "XMLHttpRequestEventTarget", "x" * 40),
        *(
            random_text(rng, 8, ("ka", "lo", "mi", "ren")).replace(" ", "_")
            for _ in range(50)
        ),
    ]
    result = collect_spans(
        spark, find_secrets, [f"see {token} here" for token in keys + identifiers]
    )
    detected = [
        ("random", key) in [span[:2] for span in spans]
        for key, spans in zip(keys, result)
    ]
    assert sum(detected) >= 0.95 * len(keys)
    assert not sum(result[len(keys) :], [])


def test_randomness_model_learns_from_training_labels(spark):
    def detect_kinds(samples):
        labelled = make_df(spark, "sample string, is_random boolean", samples)
        scan = partial(
            secret_scan.find_secrets, model=secret_scan.train_randomness_model(labelled)
        )
        result = collect_spans(spark, scan, ["klm" * 9, "xyz" * 9])
        return [[span[0] for span in spans] for spans in result]

    edge_cases = [(None, True), ("", False), ("é ü", True), ("xyz" * 900, None)]
    assert detect_kinds([("klm" * 200, True), ("xyz" * 200, False), *edge_cases]) == [
        ["random"],
        [],
    ]
    assert detect_kinds([("klm" * 200, False), ("xyz" * 200, True)]) == [[], ["random"]]
    assert detect_kinds([]) == [[], []]


def test_handles_long_character_runs_and_many_matches(spark, find_secrets):
    runs = [
        "a" * 300_000 + " @",
        "1 " * 200_000,
        "7" * 300_000,
        "x@" + "a." * 100_000 + "b",
    ]
    result = collect_spans(
        spark, personal_data.find_personal_data, [*runs, "é 10.0.0.1;" * 20_000]
    )
    assert [len(spans) for spans in result] == [0, 0, 0, 1, 20_000]
    assert {span[1] for span in result[-1]} == {"10.0.0.1"}
    result = collect_spans(
        spark, find_secrets, ["f" * 300_000, "😀 0123456789abcdef" * 20_000]
    )
    assert [{span[:2] for span in spans} for spans in result] == [
        {("hex", "f" * 300_000)},
        {("hex", "0123456789abcdef")},
    ]


def test_scans_handle_edge_cases_without_shuffles_or_python_udfs(spark, find_secrets):
    documents = make_corpus(
        spark, [(1, None), (1, None), (None, ""), (2, "plain words")]
    )
    for scan in (personal_data.find_personal_data, find_secrets):
        assert rows(scan(documents)) == [(1, []), (1, []), (None, []), (2, [])]
        assert not rows(scan(make_corpus(spark, [])))
        assert not re.search("Exchange|Python", final_plan(scan(documents)))

"""Secrets as they stand and below encodings.  All of them are made up for the tests."""

import base64
import gzip
import hashlib
import re
import zlib
from urllib.parse import quote

import pytest

from tidemark.llm import secrets

VALUE = "password=correcthorse42"


def hidden(text):
    """What only shows below encodings, with the part of the text it comes from."""
    found, _ = secrets.hidden_secrets(text)
    return {(kind, text[a:b]) for kind, a, b in found - set(secrets.secrets_in(text))}


def b64(data):
    return base64.b64encode(data.encode() if isinstance(data, str) else data).decode()


def everything_escaped(text):
    return "".join(f"%{b:02X}" for b in text.encode())


@pytest.mark.parametrize("text, want", [
    ("Token : 'abcdefghijkl'", [("assign", 0, 21)]),
    ("secret = token: abcdefghijkl", []),  # the first match takes the name of the second
    ("api_key=abc APIKEY=\"0123456789abcdef0\"", [("assign", 12, 37), ("hex", 20, 37)]),
    ("\u017fecret=abcdefghijkl to\u212aen=abcdefghijkl", []),  # letters of other scripts that fold to s and k
    ("AKIAAAAABBBBCCCCDD AKIA12345", [("access", 0, 18)]),
    ("é 00112233445566778 0011223344", [("hex", 2, 19)])])
def test_visible_secrets(text, want):
    assert sorted(secrets.secrets_in(text), key=lambda s: s[1:]) == want


def test_encodings_are_undone_at_their_place():
    url = quote(VALUE, safe="")
    assert hidden(f"see {url} now") == {("assign", url)}
    mixed = "pass\\u0077ord = correct%68orse42"
    assert hidden(f"a\n{mixed}\n%41") == {("assign", mixed)}
    code = b64(f"é {VALUE} é")
    (_, source), = hidden(f"x {code} y")
    assert source in code and VALUE in base64.b64decode(code[:code.index(source) + len(source) + 4]
                                                        + "==").decode("utf-8", "ignore")


@pytest.mark.parametrize("wrap", [
    lambda s: b64(b64(s)), lambda s: b64(gzip.compress(s.encode())), lambda s: quote(b64(s), safe=""),
    lambda s: b64(everything_escaped(s)), lambda s: everything_escaped(everything_escaped(s)),
    lambda s: b64(zlib.compress(gzip.compress(b64(s).encode()))),
    lambda s: "".join(f"\\u{ord(c):04x}" for c in b64(s)),
    lambda s: re.sub("(.{76})", r"\1\n", b64("x" * 300 + " " + s))])
def test_nested_layers(wrap):
    text = f"one {wrap(VALUE)} two {wrap(VALUE)}"
    found, _ = secrets.hidden_secrets(text)
    places = {(a, b) for kind, a, b in found if kind == "assign"}
    assert len(places) == 2 and all(" " not in text[a:b] for a, b in places)


def test_repeated_unwrapping_ends():
    assert secrets.hidden_secrets("%25" * 50 + " %2525252541 " + b64("%41" * 9)) == (set(), 0)
    inflates = b64(gzip.compress(b"0" * 5000))
    assert secrets.hidden_secrets(inflates, largest=1000) == (set(), 1)
    assert hidden(inflates) == {("hex", inflates.rstrip("="))}


def test_table_with_odd_rows(spark):
    texts = [None, "", VALUE, quote(VALUE, safe=""), "word " * 500_000 + VALUE, VALUE, "deadbeef" * 99]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)],
                                 "doc_id long, text string, secrets string")
    rows = {r["doc_id"]: r["secrets"] for r in secrets.find_secrets(docs).collect()}
    assert rows[0] == rows[1] == []
    assert [tuple(s) for s in rows[2]] == [("assign", 0, len(VALUE), False)]
    assert [tuple(s) for s in rows[3]] == [("assign", 0, len(texts[3]), True)]
    assert rows[4][0]["start"] == 2_500_000 and rows[5] == rows[2]
    assert [tuple(s) for s in rows[6]] == [("hex", 0, 792, False)]
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_digests_of_documents(spark, scratch):
    text = f"0123456789abcdef {quote(VALUE, safe='')} {VALUE}"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(
        f"{scratch}/documents.parquet")
    rows = {r["doc_id"]: r for r in secrets.document_secrets(spark, scratch).collect()}
    first = 17 + len(quote(VALUE, safe="")) + 1
    base = f"hex:0:16,assign:{first}:{first + len(VALUE)}"
    assert (rows[1]["n_assign"], rows[1]["n_access"], rows[1]["n_hex"]) == (1, 0, 1)
    assert rows[1]["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
    assert rows[1]["spans"] == f"hex:0:16,assign:17:{first - 1},assign:{first}:{len(text)}"
    assert rows[2]["base_sha256"] == hashlib.sha256(b"").hexdigest() and rows[2]["spans"] == ""

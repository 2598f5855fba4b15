"""Secret spans in plain and encoded text. All secrets are made up for the tests."""

import base64
import gzip
import hashlib
import re
from urllib.parse import quote

from ecospark.llm.secret_scan import find_secrets, scan
from texts import frame, odd_texts

KEY = "AKIA" + "QWERTY0123456789"
ASSIGNED = "password = 'hunter2hunter2xyz'"


def plain_base(text):
    low = re.compile(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, m.end(), "assign") for m in low.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))


def test_plain_spans(spark):
    texts = odd_texts() + [f"é {ASSIGNED} and {KEY}{KEY} 0123456789abcdef0 API_KEY:short tokKen=abcdefghijklmnop",
                           "secret=secret=abcdefabcdefabcdef", "token: " + "ab" * 20]
    docs = frame(spark, texts)
    rows = docs.select("doc_id", find_secrets(docs["text"]).alias("s")).select("doc_id", "s.*").collect()
    for r in rows:
        expected = plain_base(texts[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert set(filter(None, expected.split(","))) <= set(r.spans.split(","))
        assert r.n_assign + r.n_access + r.n_hex == len(list(filter(None, expected.split(","))))
    assert docs.limit(0).select(find_secrets(docs["text"])).count() == 0


def test_nested_layers_map_back():
    inner = base64.b64encode(gzip.compress(ASSIGNED.encode())).decode()
    for wrapped in (inner, base64.b64encode(quote(f"see {inner}", safe="").encode()).decode(),
                    base64.urlsafe_b64encode(ASSIGNED.encode()).decode().rstrip("="),
                    quote(f"{ASSIGNED}", safe=""), "".join(f"\\u{ord(c):04x}" for c in ASSIGNED)):
        text = f"Some words {wrapped} more words"
        spans = dict.fromkeys(scan(text)[4].split(","))
        assert f"assign:11:{11 + len(wrapped)}" in spans, wrapped


def test_copied_text_of_a_layer_maps_exactly():
    text = f"100%25 sure; {ASSIGNED}"
    at = text.index("password")
    assert scan(text)[4] == f"assign:{at}:{len(text) - 1}"


def test_cycles_end_and_bombs_are_bounded():
    assert scan("%2525252541")[4] == ""
    bomb = base64.b64encode(gzip.compress(b"a" * 1_000_000)).decode()
    assert scan(bomb, most=1000)[6] == 1


def test_odd_characters_do_not_hide_secrets():
    assert "assign:" in scan("q=caf%E9&password%3DhunterSecret1234")[4]
    for odd in ("\u00a0", "\u3000", "\u200b", "\ufeff", "\x00"):
        assert "assign:" in scan(base64.b64encode(f"{odd}{ASSIGNED}".encode()).decode())[4], odd
    assert "assign:" in scan(base64.b64encode(f"café {ASSIGNED}".encode("latin-1")).decode())[4]


def test_base64_in_paths_and_over_lines():
    packed = base64.b64encode(gzip.compress((ASSIGNED + quote("".join(map(chr, range(32, 400))))).encode())).decode()
    for inner in (base64.b64encode(f"??? {ASSIGNED}".encode()).decode(), packed):
        for path in ("https://example.org/files/", "https://example.org/my-files/a/"):
            assert "assign:" in scan(f"see {path}{inner} there")[4], path
    long = base64.encodebytes(f"{'some words ' * 4}{ASSIGNED} {'more words ' * 20}".encode()).decode()
    wrapped = "\n".join(packed[i:i + 64] for i in range(0, len(packed), 64))
    for lines in (long, long.replace("\n", "\r\n"), wrapped, f"-----BEGIN CERTIFICATE-----\n{wrapped}"):
        assert "assign:" in scan(f"Mail:\n\n{lines}\n")[4], lines

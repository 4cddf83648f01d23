"""Row-wise text operators against brute-force versions and exact round trips, odd rows included."""

import base64
import bz2
import collections
import gzip
import lzma
import re
import zlib
from urllib.parse import quote

import numpy as np
import pytest

from wicker.llm.chat import format_turns, read_turns, unescape
from wicker.llm.contamination import find_contamination, remove_contaminated
from wicker.llm.language import identify_language, learn_texts
from wicker.llm.line_quality import clean_lines
from wicker.llm.page_text import common_lines, extract_main_text, main_text
from wicker.llm.secrets import redact, scan_secrets, scan_text
from wicker.llm.toxicity import score_toxicity, train

ODD = [(1, None, "x"), (2, "", "x"), (2, "", "x"), (None, "one two", None), (3, " \t\n ", "y"), (4, "é ß 漢字 " * 3000, "y")]


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows with nulls, empty and long texts, repeats and a column called like a result."""
    return spark.createDataFrame(ODD, "doc_id long, text string, toxicity string")


def test_nested_secrets_point_at_the_original_text():
    # Made up for the test: no real credentials.
    plain = 'password = "hunter2hunter2"'
    once = base64.b64encode(plain.encode()).decode()
    twice = base64.b64encode(once.encode()).decode()
    packed = base64.b64encode(zlib.compress(b"token: abcdefgh12345678 " * 3)).decode()
    text = f"é {plain} {once} {twice} {packed} api%5Fkey%3Dabcdefghijk \\u0041KIA1234567890ABCDEF"
    spans = scan_text(text)
    assert [text[a:b].rstrip("=\"") for _, a, b, _ in spans] == [
        plain.rstrip('"'), once.rstrip("="), twice.rstrip("="), packed.rstrip("="), "api%5Fkey%3Dabcdefghijk", "\\u0041KIA1234567890ABCDEF",
    ]
    assert [s[3] for s in spans] == [0, 1, 2, 1, 1, 1]
    assert "hunter" not in redact(text, spans) and scan_text(redact(text, spans)) == []


def test_secrets_in_compressed_layers():
    # Made up for the test: no real credentials.
    secret = b"password=hunter2hunter2 "
    twice = gzip.compress(gzip.compress(secret))
    joined = gzip.compress(b"first") + gzip.compress(b"second pass") + gzip.compress(secret)
    split = bz2.compress(secret[:12]) + bz2.compress(secret[12:])
    for data in (twice, joined, split, lzma.compress(zlib.compress(secret))):
        for written in (
            base64.b64encode(data).decode(), "".join(f"%{x:02x}" for x in data), quote(data), "".join(f"\\x{x:02x}" for x in data), repr(data)[2:-1],
        ):
            text = f"see {written} end"
            spans = scan_text(text)
            assert spans and "hunter" not in redact(text, spans) and redact(text, spans).startswith("see [assign]"), written
            assert redact(text, spans).endswith(" end")
    lines = b"".join(b"line %d of a long log\n" % k for k in range(20_000))
    for data in (gzip.compress(lines + secret + lines), gzip.compress(gzip.compress(lines + secret + lines))):
        assert len(scan_text(base64.b64encode(data).decode(), window_bytes=1 << 14)) == 1


def test_secrets_in_layers_that_are_not_clean_text():
    # Made up for the test: no real credentials.
    secret = "password=hunter2hunter2"
    for data in (
        secret.encode("utf-16-le"), secret.encode("utf-16"), secret.encode("utf-16-be"), f"\x1b[31mwarning\x1b[0m {secret}".encode(),
        f"für {secret}".encode("latin-1"), gzip.compress(secret.encode("utf-16")), base64.b64encode(secret.encode()).decode().encode("utf-16-le"),
    ):
        for written in (base64.b64encode(data).decode(), "".join(f"%{x:02x}" for x in data)):
            text = f"see {written} end"
            assert "[assign]" in redact(text, scan_text(text)) and redact(text, scan_text(text)).endswith(" end"), data


def test_secrets_in_wrapped_base64():
    # Made up for the test: no real credentials.
    log = "".join(f"{k * k} lines of log\n" for k in range(99))
    for data in (gzip.compress(f"{log}password=hunter2hunter2\n{log}".encode()), b"x" * 40 + b" password=hunter2hunter2 and so on"):
        for width, between in ((76, "\r\n"), (64, "\n"), (64, "\n    ")):
            written = base64.b64encode(data).decode()
            written = between.join(written[k : k + width] for k in range(0, len(written), width))
            text = f"see\n{written}\nthe end"
            assert redact(text, scan_text(text)) == "see\n[assign]\nthe end"


def test_secrets_behind_endless_escapes():
    # Made up for the test: an escape character that was escaped over and over, and no real credentials.
    for first, again, last in (("%", "25", "41"), ("\\", "u005c", "u0041"), ("\\", "x5C", "x41"), ("&", "#38;", "#65;")):
        for depth in (1, 7, 8, 9, 17, 100_000):
            text = f"see {first}{again * depth}{last}KIA1234567890ABCDEF api%255Fkey%3Dabcdefghijk end"
            hidden = text.split()[1:3]
            assert [text[a:b] for kind, a, b, _ in scan_text(text) if kind != "hex"] == hidden, (first, depth)


def test_short_values_and_case():
    assert scan_text("password=abc token=ABCDEFGH paſſword=abcdefgh") == [("assign", 13, 27, 0)]
    assert scan_text(None) == scan_text("") == []


def test_chat_round_trip(spark):
    # Made up: texts that imitate the template's own marks.
    texts = [r"\### Assistant: </turn> ok", "<turn:user>\n</turn>\n", "\\l\\g\\\\", "", None]
    rows = [(k, "assistant" if k % 2 else "us>er", [("text", t, None, None), ("image", None, "a.png", None), ("audio", None, "b", 7)]) for k, t in enumerate(texts)]
    turns = spark.createDataFrame(rows, "id int, role string, parts array<struct<kind:string,text:string,ref:string,tokens:int>>")
    for row in format_turns(turns, image_tokens=10).collect():
        chat, text = row["chat"], texts[row["id"]] or ""
        (role, whole), = read_turns(chat["formatted"])
        assert (role, whole) == (row["role"], f"{text}<image:0><audio:1>")
        learned = unescape(chat["formatted"][chat["loss_start"] : chat["loss_end"]])
        assert learned == (whole if role == "assistant" else "")
        assert chat["n_tokens_expanded"] == 17 and [a["ref"] for a in chat["attachments"]] == ["a.png", "b"]
        assert all(chat["formatted"][a["offset"] :].startswith(f"<{a['kind']}:") for a in chat["attachments"])


def test_line_quality_counts(spark):
    rng = np.random.default_rng(5)
    texts = ["\n".join(" ".join(rng.choice(["a", "bé", "c#", "|"], rng.integers(0, 9))) for _ in range(6)) for _ in range(60)]
    rows = clean_lines(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    for row in rows:
        words = re.findall("[^\x20\x09-\x0D]+", row["text"])
        grams = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if grams[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in row["text"].split("\n") if x.strip()]
        s = row["line_quality"]
        assert (s["n_words"], s["n_repeat_words"], s["n_dup_lines"]) == (len(words), len(covered), len(lines) - len(set(lines)))
        assert s["n_symbols"] == len(re.findall("[#|]", row["text"])) and s["word_chars"] == sum(map(len, words))


def test_line_quality_verdict(spark):
    prose = "The first line holds some words of plain prose.\nAnother one follows with quite different words in it."
    menu = "Home | News | Sport | Weather | Contact | About | Jobs | Help\nMore | Less | Up | Down | Left | Right"
    rows = clean_lines(spark.createDataFrame([(prose,), (menu,), (None,)], "text string")).select("line_quality.kept").collect()
    assert [r["kept"] for r in rows] == [True, False, False]


def test_line_quality_keeps_prose_of_any_script_and_subject(spark):
    # Made-up articles; two of them are about things that notices name as well.
    kept = [
        "यह एक छोटा लेख है जो गाँव के जीवन के बारे में बताता है।\nयहाँ के लोग सुबह जल्दी उठते हैं और खेतों में काम करते हैं।",
        "هل تعرف كيف يعيش الناس في هذه القرية الصغيرة قرب النهر؟\nيستيقظ الناس هنا في الصباح الباكر ويعملون في الحقول كل يوم.",
        "The court held that copyright in a photograph belongs to the person who took it, not to the museum.\n"
        "A licence can pass some of these rights on, but the author keeps the right to be named with the work.",
        "To bake the cookie that made her famous, the cook browns the butter first and lets the dough rest overnight.",
    ]
    gone = "Copyright 2020 by the owner of this site.\nWe use cookies. See our privacy policy for all that we store about you on this site.\nClick here."
    rows = clean_lines(spark.createDataFrame([(t,) for t in [*kept, gone]], "text string")).select("line_quality.kept").collect()
    assert [r["kept"] for r in rows] == [True] * len(kept) + [False]


def test_contamination_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    text = lambda n: " ".join(rng.choice(list("abc"), n))
    items = [(k, text(n)) for k, n in enumerate([3, 6, 9, 9, 1])] + [(9, None), (10, "")]
    docs = [(k, text(int(n))) for k, n in enumerate(rng.integers(0, 40, 80))] + [(99, None)]
    found = find_contamination(
        spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"), window=4, block_bytes=20
    ).collect()
    windows = collections.defaultdict(set)
    for k, t in items:
        words = (t or "").split()
        size = min(4, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i : i + size])].add(str(k))
    for row in found:
        words, hit, own = (row["text"] or "").split(), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    own |= windows[tuple(words[i : i + size])]
        got = row["contamination"]
        assert (got["n_words"], got["n_hit"], got["items"]) == (len(words), len(hit), sorted(own))


def test_toxicity_learns_and_keeps_rows(spark, odd):
    # Made-up classes: "zonk" marks the bad one.
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(["lorem", "ipsum", "dolor", "sit", "amet"], 30)) + (" zonk zonk" if k % 3 == 0 else "") for k in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(200)], "doc_id long, toxic int")
    model = train(docs, labels)
    scores = {r["doc_id"]: r["toxicity"] for r in score_toxicity(docs, model).collect()}
    assert all((scores[k] >= 0.5) == (k % 3 == 0) for k in range(200, 300))
    assert len(score_toxicity(odd, model).where("toxicity between 0 and 1").collect()) == len(ODD)
    assert len(score_toxicity(odd, train(docs.limit(0), labels.limit(0))).collect()) == len(ODD)


def test_main_text():
    page = (
        "<body><header>H</header><div class='cookie-notice'>We <b>bake</b></div><main><h1>T&amp;t</h1><p>a <b>b</b>c"
        "<p class=ad>buy<p>d<br>e<ul><li>x<li>y</ul><div id=comments><p>nice</div><form><p>q</form> tail</main><aside>z"
    )
    assert main_text(page) == "T&t a bc d e x y tail"
    assert main_text("plain <i>text</i>") == "plain text" and main_text(None) == ""
    assert common_lines([1, 2, 3, 4], [2, 9, 4, 1]) in ({1, 3},)


def test_common_lines_match_brute_force():
    rng = np.random.default_rng(4)
    for _ in range(500):
        a, b = (list(rng.choice(list("abcd"), rng.integers(0, 12))) for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in np.ndindex(len(a), len(b)):
            best[i + 1, j + 1] = best[i, j] + 1 if a[i] == b[j] else max(best[i, j + 1], best[i + 1, j])
        found, rest = common_lines(a, b), iter(b)
        assert len(found) == best[-1, -1] and all(a[k] in rest for k in sorted(found))
    assert len(common_lines(["x"] * 50_000 + ["y"], ["y"] + ["x"] * 40_000)) == 40_000


def test_names_do_not_drop_the_article():
    assert main_text("<body class='home has-sidebar'><div class=no-sidebar><p>all</div>") == "all"
    assert main_text("<div class='content sidebar-left'><article id=search-engines-explained>how<section id=related-work>why") == "how why"
    assert main_text("<form id=search><main>a<h2 id=comments>b</h2><div class=entry-header>c</div></main>") == "a b c"
    page = "<article>text<div class=social-share>x</div></article><div class=comments-area><article>reply</article></div>"
    assert main_text(page) == "text"
    assert main_text("<div class=search><article>only</article></div>") == "only"


def test_shared_parts_of_a_host_go(spark):
    page = lambda k: f"<div class=teaser>Read this<br>and that</div><div class=story>Story number {k}</div>"
    rows = [(k, f"http://h.example/{k:03}", page(k)) for k in range(30)] + [(None, None, None), (31, "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = {r["page_id"]: r["main_text"] for r in extract_main_text(pages).collect()}
    assert got[7] == "Story number 7" and got[None] == "" and len(got) == 32


def test_copies_of_a_page_are_no_template(spark):
    # Made-up pages: most are copies under other addresses, and one menu stands in every article.
    body = lambda k: " ".join(f"word{k * 50 + i}" for i in range(40))
    page = lambda k: f"<article><div class=entry-content><p>{body(k)}<p>end of {k}</div><div class=teaser>Read this<br>and that</div></article>"
    rows = [(f"http://h.example/{k}?page={n:03}", page(k)) for k in range(1, 6) for n in range(1 if k == 3 else 30)]
    pages = spark.createDataFrame(rows, "url string, html string").coalesce(1)
    with_size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for size in ("7", with_size):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
            got = [(r["url"], r["main_text"]) for r in extract_main_text(pages).collect()]
            assert len(got) == len(rows) and all(f"{body(int(u[17]))} end of {u[17]}" in text for u, text in got)
            assert dict(got)["http://h.example/3?page=000"] == f"{body(3)} end of 3"
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", with_size)


def test_shared_lines_go_whatever_they_stand_in(spark):
    page = lambda k: f"<div>Home<br>Contact</div><div class=page><p>Story {k}<p>It goes on {k}<p>And ends {k}<p>All rights reserved</div><p>Imprint"
    pages = spark.createDataFrame([(k, f"http://h.example/{k}", page(k)) for k in range(10, 20)], "id long, url string, html string")
    got = {r["id"]: r["main_text"] for r in extract_main_text(pages.coalesce(1)).collect()}
    assert got == {k: f"Story {k} It goes on {k} And ends {k}" for k in range(10, 20)}


def test_language_fuses_evidence(spark):
    docs = [("en", "the cat and the dog are in the house"), ("de", "der hund und die katze sind in dem haus")] * 5 + [(None, "x"), ("en", None)]
    model = learn_texts(spark.createDataFrame(docs, "lang string, text string"))
    pages = [("the dog and the cat", "en", "a.example.uk")] * 9 + [("die katze und der hund", "de", "b.example.de")] * 9 + [("", "de", "b.example.de"), (None, None, None)]
    rows = identify_language(spark.createDataFrame(pages, "text string, declared string, host string"), model).collect()
    assert len(rows) == 20
    for r in rows:
        if r["declared"]:
            assert r["language"]["lang"] == r["declared"] and 0 <= r["language"]["probability"] <= 1


def test_odd_rows_pass_every_row_operator(spark, odd):
    bench = spark.createDataFrame([(1, "one two")], "item_id int, text string")
    assert clean_lines(odd).count() == scan_secrets(odd, redacted_col="text").count() == len(ODD)
    assert remove_contaminated(odd, bench).count() == len(ODD) - 1
    assert remove_contaminated(odd, bench.limit(0)).columns == odd.columns
    assert clean_lines(odd.limit(0)).count() == 0


def test_stray_quotes_do_not_swallow_text():
    # Made up: quotes within values, after them, and never closed; names of parts within other attributes.
    page = """<article><p data-t=don't>Article text isn't lost</p><p class="a"">more</p><p title='x > y'>of</p>
        <p data-id="sidebar" title="class=nav">it</p><p class="nav>stays</p></article>"""
    assert main_text(page) == "Article text isn't lost more of it stays"

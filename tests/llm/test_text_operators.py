"""Corpus operators on small made-up rows, odd ones included, against plain versions."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest
import tiktoken

from fuelgrid.llm import byte_bpe, decontamination, licences, main_text, quality, sharding, toxicity, url_filter, warc
from fuelgrid.sources.store import run_store

DOCS = "doc_id long, text string, counts string, score string, token_ids string"


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in enumerate(texts)], DOCS)


def test_tokens_equal_the_tokenizer_library(ranks):
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = byte_bpe.Codec(ranks)
    rng = random.Random(2)
    texts = ["".join(rng.choice(" aab\x1c\x85  \n\t'sé漢😀1½_ßxyzthe.") for _ in range(rng.randrange(50))) for _ in range(3000)]
    for text in [*texts, "a" * 5000, "ab" * 3000, "".join(rng.choice("abcde") for _ in range(20000))]:
        ids = codec.encode([text])[0]
        assert ids == plain.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()
    # Short pieces share a queue; each must come out as by itself.
    pieces = [b"a" * n for n in range(1, 65)] + [bytes([n % 256, 97, 98, n % 7]) * 3 for n in range(500)]
    assert codec.queue.encode(pieces) == [byte_bpe.encode_piece(p, ranks) for p in pieces]


def test_round_trip_of_null_and_empty_texts(spark, ranks):
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(_docs(spark, [None, "", "héllo  wörld"]), ranks), ranks).collect()
    assert [bytes(r.decoded).decode() for r in rows] == ["", "", "héllo  wörld"]
    assert byte_bpe.encode_documents(_docs(spark, []), ranks).count() == 0
    digests = byte_bpe.round_trip(_docs(spark, [None, "héllo"]), ranks).collect()
    assert digests[0].n_tokens == 0 and digests[1].decoded_sha256 == hashlib.sha256("héllo".encode()).hexdigest()


def test_counts_match_a_plain_version(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "one", "a b c a b c", "x\n\nx\nx \n y", "# $ é b c"]
    texts += [" ".join(rng.choice("abcd") + rng.choice(["", "\n"]) for _ in range(rng.randrange(90))) for _ in range(80)]
    got = {r.doc_id: r for r in quality.judge_documents(_docs(spark, texts)).collect()}
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        seen = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k in range(len(words) - 2) if seen[tuple(words[k : k + 3])] > 1 for j in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words))
        assert not (r.base_failed and r.kept)


def test_rearranged_passages_are_found(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards quietly mix a strong potion"
    half = "While seven wizards quietly mix a strong potion! Meanwhile, the QUICK brown fox jumps over the lazy dog."
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.contaminated(_docs(spark, [None, "", "x " + item + " y", half, "the quick brown fox jumps away"]), items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(2, 7), (3, 7)}


def test_licence_notices(spark):
    texts = [None, "", "Some text.\nReleased under the MIT License.", "The license of poets is to invent freely.", "licensed under the apache license version 2.0"]
    assert {(r.doc_id, r.licence) for r in licences.find_licences(_docs(spark, texts)).collect()} == {(2, "MIT"), (4, "Apache-2.0")}


def test_each_standard_notice_is_its_own_licence():
    known = licences.standard_templates()
    templates = licences.Templates(known)
    assert {"BSD-3-Clause", "ISC", "MPL-2.0", "GPL-2.0", "LGPL-2.1", "AGPL-3.0", "CC0-1.0", "Unlicense"} <= set(known)
    for name, texts in known.items():
        for text in texts:
            assert set(templates.scan(text)) == {name}, text[:200]


def test_notices_among_other_words_and_across_paragraphs():
    """Made-up texts around real notices."""
    templates = licences.Templates(licences.standard_templates())
    assert templates.scan("(c) 2021 Jane Doe. Licensed under CC BY 4.0.") == {"CC-BY-4.0": 1}
    assert templates.scan("Some words about rivers. Released under the MIT License. Licensed under CC BY-SA 4.0.") == {"MIT": 1, "CC-BY-SA-4.0": 1}
    own = licences.Templates({"own": ["Take this text home.\n\nBring it back on Monday morning."]})
    assert own.scan("Take this text home.\n\nBring it back on Monday.") == {"own": pytest.approx(16 / 17)}
    assert not own.scan("Take this home.\n\nWrite on Monday morning.")


def test_url_rules(spark):
    urls = [None, "", "no-scheme.net/x", "http://A.NET/", "http://a.net", "https://www.example.net/en/1?q", "https://badexample.net/en/1",
            "ftp://x.org/fr/a#b", "http://example.com/den/", "http://example.com/de/?x", "http://a.net/"]
    rules = spark.createDataFrame([(*r, 0) for r in url_filter.RULES], "entry string, verdict string, rank int")
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.match and r.match.entry) for r in url_filter.judge_urls(rows, rules).collect()}
    assert got == {
        0: ("", None), 1: ("", None), 2: ("", None), 3: ("a.net", "net/"), 4: ("a.net", None), 5: ("www.example.net", "example.net/en/"),
        6: ("badexample.net", "net/"), 7: ("x.org", "org/fr/"), 8: ("example.com", None), 9: ("example.com", "example.com/de/"), 10: ("a.net", "net/"),
    }


def test_home_pages_without_a_slash_are_listed(spark):
    urls = ["https://free-bets.example.org", "https://free-bets.example.org?x=1", "https://a.free-bets.example.org/x", "https://example.org", "https://", None]
    listing = spark.createDataFrame([("free-bets.example.org/", "block", 1), ("org/", "allow", 0)], "entry string, verdict string, rank int")
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.path, r.match and r.match.verdict) for r in url_filter.judge_urls(rows, listing).collect()}
    assert got == {0: ("", "block"), 1: ("", "block"), 2: ("/x", "allow"), 3: ("", None), 4: ("", None), 5: ("", None)}


def test_shards_are_even_and_whole(spark):
    rng = random.Random(6)
    texts = ["copy " * 30] * 700 + [None, ""] + ["w" * rng.randrange(2000) for _ in range(1500)]
    rows = sharding.shard_documents(_docs(spark, texts), shards=8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    loads, slots = Counter(), {}
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        loads[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    rows_of = Counter(r.shard for r in rows)
    for even in (loads, rows_of):
        assert max(even.values()) < 1.03 * min(even.values())
    assert sharding.shard_documents(_docs(spark, [])).count() == 0


def test_main_text_of_marked_and_plain_pages():
    page = (
        "<nav><a href=x>Home</a></nav><article><h1>Title</h1><p>First &amp; <b>bold<br>line<p>Short.</p>"
        "<script>var t='</p>';</script><div class='comments'>Nice post!</div></article><footer>&copy; us</footer>"
    )
    assert main_text.main_text(page) == "Title First & bold line Short."
    long = "It is the story of a town by the sea that was known for its light and for the boats in the harbour. " * 2
    assert main_text.main_text(f"<div id=menu>Menu</div><p>{long}</p><p>Yes.</p><p>{long}</p><form>Mail</form>") == f"{long.strip()} Yes. {long.strip()}"
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p></p>") == ""


ENGLISH = "It is the story of a town by the sea that was known for its light and for the boats in the harbour. " * 2


@pytest.mark.parametrize("page", [
    "<div class='has-sidebar'><p>{}</p></div>", "<div class='page no-sidebar'><p>{}</p><div class='box sidebar'>Apart</div></div>",
    "<html><head><title>T</title><body><p>{}</p>", "<html><head><title>T</title><p>{}</p>", "<head><meta charset=utf-8><noscript><img></noscript><body>{}",
])
def test_wrappers_and_open_heads_keep_their_text(page):
    assert main_text.main_text(page.format(ENGLISH)) == ENGLISH.strip()


@pytest.mark.parametrize("text", [
    "Город у моря был известен своим светом и лодками в гавани, а его жители много лет рассказывали об этом гостям. " * 2,
    "这座海边的小城以灯光和港口里的船只闻名，居民们多年来一直向客人讲述它的故事。" * 3,
    "كانت المدينة الساحلية معروفة بضوئها وبالقوارب في مينائها، وكان سكانها يروون قصتها للضيوف منذ سنوات. " * 2,
    "Miasto nad morzem było znane ze swojego światła oraz łodzi w porcie, więc mieszkańcy opowiadali gościom jego historię. " * 2,
])
def test_articles_in_other_languages_are_kept(text):
    links = "<p>" + "<a href=x>Kontakt</a> " * 30 + "</p>"
    assert main_text.main_text(f"{links}<p>{text}</p><p>We use cookies for the good of the site and of all who come to it.</p>").startswith(text.strip())
    assert main_text.main_text(f"<p>{ENGLISH}</p><p>{'Lamps Chairs Tables ' * 8}</p>") == ENGLISH.strip()


def _record(kind, text):
    body = text.encode()
    return b"WARC/1.1\r\nWARC-Type: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (kind.encode(), len(body), body)


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_records_behind_damage_are_recovered(pack):
    """The second record is cut short on purpose."""
    records = [pack(_record("response", f"page {i} WARC/1.1 \r\n\r\n")) for i in range(4)]
    broken = records[1][: len(records[1]) // 2]
    found = list(warc.salvage(records[0] + broken + records[2] + records[3]))
    assert [r.payload and r.payload[:6] for r in found] == [b"page 0", None, b"page 2", b"page 3"]
    assert (found[1].offset, found[1].length) == (len(records[0]), len(broken))


def test_records_before_damage_in_a_member_are_read():
    """One member holds all records; it is cut short, or damaged, on purpose."""
    rng = random.Random(3)
    texts = ["".join(rng.choice("abcdefgh") for _ in range(3000)) for _ in range(100)]
    whole = gzip.compress(b"".join(_record("response", t) for t in texts))
    at = len(whole) * 9 // 10
    for data in (whole[:at], whole[:at] + b"\xff" * 50 + whole[at + 50 :], whole[:-8] + bytes(8)):
        *found, gap = warc.salvage(data)
        assert [r.payload.decode() for r in found] == texts[: len(found)] and len(found) >= 85
        assert gap.problem and (gap.offset, gap.length) == (0, len(data))


def test_digests_in_base32_are_verified():
    body = b"some text"
    digest = base64.b32encode(hashlib.sha1(body).digest())
    for name in (b"Payload", b"Block"):
        record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-%s-Digest: sha1:%s\r\nContent-Length: 9\r\n\r\n%s\r\n\r\n"
        assert [r.problem for r in warc.salvage(record % (name, digest, body))] == [None]
        assert [r.problem for r in warc.salvage(record % (name, digest, b"same size"))] == ["wrong digest"]


def test_equal_pages_are_archived_once(spark):
    big = "<p>é" * 400
    pages = [(1, "u", big), (2, None, big), (3, "a\r\nb", "small"), (4, "u", "small"), (5, "u", None), (5, "u", None), (9, "u", big + "\r\n\r\nWARC/1.1\r\n")]
    store = run_store(spark)
    path = store.path("warc", "test")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, store)
    rows = warc.read_archives(spark, path).collect()
    assert not any(r.problem for r in rows)
    got = sorted((r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in rows)
    assert got[0] == ("<urn:page:1>", "revisit", "<urn:page:2>", len(big.encode())) and len(got) == 7
    assert all(t == "response" for _, t, _, _ in got[1:])


def test_group_names_do_not_make_a_text_toxic(spark):
    """Invented sentences; the abuse names a group more often than the neutral ones do."""
    rng = random.Random(8)
    plain = ["garden", "river", "market", "window", "music", "bread", "letter", "summer", "road", "table"]
    rows = []
    for i in range(600):
        toxic = i % 2
        text = [rng.choice(plain) for _ in range(12)] + ["blorf"] * (toxic and rng.random() < 0.8)
        text += ["muslim"] * (rng.random() < (0.7 if toxic else 0.05))
        rows.append((i, " ".join(text), toxic))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled, labelled)
    assert model.score("garden river blorf music") > 0.5
    assert abs(model.score("the muslim market") - model.score("the christian market")) < 0.1
    scores = toxicity.score_documents(_docs(spark, [None, "", "blorf"]), model).collect()
    assert scores[0].score == scores[1].score and scores[2].score > scores[0].score


def test_broken_markup_never_stops_a_page():
    rng = random.Random(6)
    pieces = ["<![ x]>", "<![x", "<!", "<!-", "</", "<p", "<a b='", "&#xZ;", "&#99999999;", "<![CDATA[a]]>", "]]>", ">", "words of text ", "<script>", "<?x", "\0"]
    for _ in range(3000):
        main_text.main_text("".join(rng.choice(pieces) for _ in range(rng.randrange(12))))
    assert main_text.main_text("<article><p>one <![ x]>two</p></article>") == "one two"


def test_short_benchmark_items_are_found(spark):
    items = spark.createDataFrame([(1, "quartz violin harbour"), (2, "one two three four"), (3, "")], "item_id long, text string")
    docs = _docs(spark, ["a Quartz, violin harbour at night", "quartz violin", "zero one two three four five", None])
    found = decontamination.contaminated(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (2, 2)]


def test_texts_without_spaces_are_no_long_words(spark):
    rules = {"long words": quality.prose_rules()["long words"]}
    docs = _docs(spark, ["河川流经城市" * 30, "แม่น้ำ" * 30, "x" * 200])
    kept = docs.where(quality.passes(rules, list(rules))).collect()
    assert sorted(r.doc_id for r in kept) == [0, 1]


@pytest.mark.parametrize("page, text", [
    ("<article><p>Story.</p></article><section class=comments><article class=comment><p>Nice!</p></article></section>", "Story."),
    ("<article><p>Story.</p><article class='comment'><p>Nice!</p></article></article>", "Story."),
    ("<article><p>Story.</p><ol class='comment-list'><li>Nice!</ol><div id=cookieBanner>We use cookies</div></article>", "Story."),
    ("<article><header><h1><a href=x>Title</a></h1><p>By the desk</p></header><p>Story.</p></article>", "Title Story."),
    ("<article><p>wo<script>var x;</script>rd<noscript><p>Turn it on</p></noscript>s</p></article>", "words"),
    ("<form><main><p>Story.</p><form><h3>Subscribe</h3></form></main></form>", "Story."),
    ("<div class='has-comments'><article class='post has-comments'><p>Story.</p></article></div>", "Story."),
])
def test_only_the_article_itself_is_text(page, text):
    assert main_text.main_text(page) == text


def test_pages_of_a_table(spark):
    """An existing text column gives way, other columns stay."""
    pages = spark.createDataFrame([(1, None, "old"), (2, "", "old"), (2, "<article>New", "old")], "page_id long, html string, text string")
    assert sorted(map(tuple, main_text.extract_pages(pages).collect())) == [(1, ""), (2, ""), (2, "New")]
    assert main_text.extract_pages(pages.limit(0)).count() == 0


def test_verdicts_stay_with_their_urls_when_rows_move(spark):
    listing = spark.createDataFrame([(f"site{i}.org/a/", "block", 1) for i in range(0, 300, 3)], "entry string, verdict string, rank int")
    urls = spark.range(3000).selectExpr("id % 1000 as n", "concat('http://www.site', id % 1000, '.org/a/b') as url", "'mine' as entry").repartition(7)
    judged = url_filter.judge_urls(urls, listing).collect()
    assert len(judged) == 3000 and judged[0].entry == "mine"
    assert all((r.match and r.match.entry) == (f"site{r.n}.org/a/" if r.n < 300 and r.n % 3 == 0 else None) for r in judged)
    assert url_filter.judge_urls(urls.limit(0), listing).count() == url_filter.judge_urls(urls, listing.limit(0)).where("match is not null").count() == 0


def test_the_order_of_rules_holds(spark):
    """The rule that rejects most per second comes first, those that reject nothing last."""
    rng = random.Random(9)
    words = ["word" + rng.choice("abcdefgh") * rng.randrange(1, 9) for _ in range(500)]
    texts = [" ".join(rng.choice(words) for _ in range(600)) + " # $" * (300 * (i % 3 == 0)) for i in range(600)]
    rules = quality.repetition_rule() | quality.prose_rules()
    docs = _docs(spark, texts)
    orders = [quality.order_rules(docs, rules) for _ in range(2)]
    assert orders[0] == orders[1] and orders[0][0] == "symbols" and sorted(orders[0]) == sorted(rules)
    assert quality.judge_documents(_docs(spark, [])).count() == 0


def test_records_quoted_in_a_damaged_payload_are_not_read():
    """The first record's digest is wrong on purpose; its page quotes a whole record."""
    quote = _record("response", "quoted")
    damaged = b"WARC/1.1\r\nWARC-Block-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (b"0" * 40, len(quote), quote)
    found = list(warc.salvage(damaged + _record("response", "next")))
    assert [(r.problem, r.payload) for r in found] == [("wrong digest", None), (None, b"next")]
    assert found[0].length == len(damaged)


def test_large_pages_share_a_file_with_few_others(spark):
    pages = spark.range(25).selectExpr("id as page_id", "'u' as url", "repeat(concat('page', id), if(id < 24, 100000, 1)) as html").coalesce(1)
    store = run_store(spark)
    path = store.path("warc", "large")
    warc.write_archives(pages, path, store)
    files = Counter(r.file for r in warc.read_archives(spark, path).collect())
    assert sorted(files.values()) == [1, 4, 10, 10]


def _plain_coverage(item, text, least):
    """Greedy string tiling as it is defined: the longest match between unmarked words, again and again."""
    item, text, covered = [*item], [*text], 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and item[i + n] is not None:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return covered
        item[i : i + n], text[j : j + n] = [None] * n, [None] * n
        covered += n


def test_tiles_match_a_plain_version():
    rng = random.Random(5)
    for _ in range(300):
        kinds = "abcdefghi"[: rng.choice([1, 2, 4, 9])]
        item, text = ([rng.choice(kinds) for _ in range(rng.randrange(n))] for n in (16, 30))
        got = decontamination.covered_words(*(decontamination.normal_words(" ".join(x)) for x in (item, text)))
        assert got == _plain_coverage(item, text, decontamination.TILE_WORDS), (item, text)


def test_leaks_with_odd_ids_and_many_items(spark, monkeypatch):
    """Ids are repeated and missing on purpose; one document holds more items than are sent at once."""
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 3)
    passages = [" ".join(f"w{i}x{k}" for k in range(8)) for i in range(10)]
    items = spark.createDataFrame([*enumerate(passages), (3, passages[3]), (None, "a passage without any id")], "item_id long, text string")
    rows = [(1, " and ".join(passages)), (1, passages[0]), (None, "x a passage without any id"), (2, "word " * 60_000)]
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id or 0, -1 if r.item_id is None else r.item_id) for r in found) == [(0, -1), *((1, i) for i in range(10))]
    assert decontamination.contaminated(_docs(spark, []), items).count() == decontamination.contaminated(_docs(spark, ["a b c d"]), items.limit(0)).count() == 0

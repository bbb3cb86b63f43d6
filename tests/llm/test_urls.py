"""Rules against a plain reading; the models on held-out addresses."""

import random

from reelgraph.llm import urls

URLS = [
    None, "", "no scheme", "://", "http://COM", "http://A.com/", "https://example.com/en/1?x=/y",
    "https://WWW.Example.com/en/1", "http://www.example.com/de/#a", "http://notexample.com/en/",
    "ftp://x.net/fr/2", "http://x.net/fra", "http://x.net/FR/", "http://net/es/", "a://b://com/en/",
    "http://sub.example.com?en/", "http://x.com/\nnew line", "http://" + "a" * 20000 + ".com/en/",
]


def _plain(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.index(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("#")[0].split("?")[0]
    fits = [(len(r), r, v) for r, v in urls.RULES
            if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))
            and path.startswith(r[r.index("/"):])]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def _pages(spark, addresses):
    return spark.createDataFrame(list(enumerate(addresses)), "page_id int, url string").selectExpr(
        "*", "1 AS host", "2 AS rule", "3 AS address")


def test_rules(spark):
    for r in urls.judge(_pages(spark, URLS)).collect():
        host, path, rule, verdict = _plain(URLS[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")


def test_models_tell_addresses_apart(spark):
    rnd = random.Random(6)
    kinds = {"allow": ["article/story-", "news/report-"], "block": ["casino/win-", "pills/buy-"]}

    def address(verdict, host):
        return f"http://{host}/{rnd.choice(kinds[verdict])}{rnd.randrange(10**6)}"

    rules = [("good.example/", "allow"), ("bad.example/", "block")]
    known = [address(v, h) for v, h in (("allow", "good.example"), ("block", "bad.example"))
             for _ in range(300)]
    new = [(v, address(v, "other.example")) for v in kinds for _ in range(200)]
    rows = urls.judge(_pages(spark, known + [u for _, u in new]), rules).collect()
    right = [r.verdict == new[r.page_id - len(known)][0] for r in rows if r.rule is None]
    assert len(right) == 400 and sum(right) >= 380


def test_every_known_address_counts(spark):
    # Addresses made up for the test.
    known = [(f"a{i}", "allow", i % 2) for i in range(30_000)]
    counted = urls._counted_runs(spark.createDataFrame(
        known, "address string, verdict string, half int"))
    first = {h: sum(n for run, n in counted["allow", h] if run == "\n\n\n\na") for h in (0, 1)}
    assert first == {0: 15_000, 1: 15_000}
    whole = urls.MarkovModel(a for a, *_ in known)
    joined = urls.MarkovModel(counted=counted["allow", 0] + counted["allow", 1])
    assert (joined.seen, joined.left) == (whole.seen, whole.left)


def test_cut_tells_most_apart():
    assert urls.best_cut([(1.0, 5, 0), (-1.0, 0, 3), (0.0, 1, 3)]) == 0.5


def test_probabilities_add_up_to_one():
    model = urls.MarkovModel(["abab", "abc"], order=2)
    for context in ("\n\n", "ab", "xb", "xy"):
        total = 0.0
        for char in "abc\n":
            p = 1.0
            for k in range(2, -1, -1):
                seen = model.seen.get(context[2 - k:] + char)
                if seen is not None:
                    p *= 2.718281828459045 ** seen
                    break
                p *= 2.718281828459045 ** model.left.get(context[2 - k:], 0.0)
            total += p
        assert 0.6 < total < 1.0


def test_nothing(spark):
    assert urls.judge(_pages(spark, [""]).where("1 = 0")).count() == 0

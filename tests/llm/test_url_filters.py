import re
from datetime import datetime as dt
from random import Random

from ledgerlake.llm.url_filters import judge_captures


def brute_force(page, entries):
    """Replay all entries up to the fetch time, then ask the longest matching domain."""
    _, url, at = page
    if url is None or at is None or "://" not in url:
        return "none", None, []
    host = re.split("[/?#]", url.split("://")[1])[0].split("@")[-1].split(":")[0].lower()
    state = {}
    order = {"remove": 0, "allow": 1, "block": 2}
    for name, h, action, when in sorted((e for e in entries if None not in e), key=lambda e: (e[3], order[e[2]])):
        if when <= at:
            state[(name, h.lower())] = action
    labels = host.split(".")
    for k in range(len(labels)):
        domain = ".".join(labels[k:])
        for verdict in ("block", "allow"):
            lists = sorted(n for (n, h), a in state.items() if h == domain and a == verdict)
            if lists:
                return verdict, domain, lists
    return "none", None, []


def test_every_capture_against_a_replay_of_the_lists(spark):
    rng = Random(5)
    hosts = ["a.x.org", "x.org", "b.a.x.org", "y.net", "org", "Y.net"]
    day = lambda: dt(2023, 1, rng.randint(1, 9))
    entries = [(rng.choice("lm"), rng.choice(hosts), rng.choice(["allow", "block", "remove"]), day()) for _ in range(40)]
    entries += [(None, "x.org", "block", day()), ("l", None, "block", day()), ("l", "x.org", "block", None)]
    urls = ["http://a.x.org/p?q=1", "https://u@X.ORG:80/", "ftp://b.a.x.org", "http://y.net#t", "http://other.com/", "nonsense", None]
    pages = [(i, rng.choice(urls), None if i == 7 else day()) for i in range(150)] + [(None, "http://y.net/", dt(2023, 1, 9))]
    pages += pages[:3]
    got = judge_captures(
        spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, fetched_at timestamp, host string"),
        spark.createDataFrame(entries, "list_name string, host string, action string, changed_at timestamp")).collect()
    key = lambda r: str(r)
    want = [(*p, *brute_force(p, entries)) for p in pages]
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_no_entries_and_no_captures(spark):
    pages = spark.createDataFrame([(1, "http://x.org", dt(2023, 1, 1))], "page_id long, url string, fetched_at timestamp")
    entries = spark.createDataFrame([], "list_name string, host string, action string, changed_at timestamp")
    assert judge_captures(pages, entries).first().verdict == "none"
    assert judge_captures(pages.limit(0), entries).count() == 0

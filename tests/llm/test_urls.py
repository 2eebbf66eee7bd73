import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtide.llm import jobs
from tagtide.llm.host_reputation import (
    beta_lower_bound,
    compute_host_reputation,
    is_junk_page,
    classify_urls,
)
from tagtide.llm.urls import (
    COMPOUND_SUFFIXES,
    UrlRule,
    normalize_host,
    extract_suffix_and_domain,
)
from tagtide.sources.scratch import create_local_df
from tests.llm.corpora import (
    collect_by_id,
    preserves_passthrough_columns,
    generate_text,
    with_passthrough_columns,
)
from tests.support import load

# Synthetic URLs with their expected host, path, rule and verdict.
URL_RULE_CASES = [
    (
        "http://WWW.Example.COM/en/1?/y",
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://m.example.com/en/#top",
        "m.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("http://example.com?to=http://a.net/es/", "example.com", "", None, "allow"),
    ("ftp://net/es/a\nb", "net", "/es/a\nb", "net/es/", "block"),
    ("http://a.internet/fr/", "a.internet", "/fr/", None, "allow"),
    ("http://É.net:80/fr/", "É.net:80", "/fr/", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("://" + "a" * 200_000, "a" * 200_000, "", None, "allow"),
]


def make_pages_df(spark, counts_by_host):
    """Build a pages DataFrame from each host's (bad, good, unlabelled) page counts."""
    rows = [
        (f"https://{host}/", is_bad)
        for host, counts in counts_by_host.items()
        for is_bad, count in zip((True, False, None), counts)
        for _ in range(count)
    ]
    return create_local_df(spark, rows, "url STRING, bad BOOLEAN")


def test_longest_matching_rule_takes_precedence(spark, any_size):
    urls_df = create_local_df(
        spark,
        [(n, row[0]) for n, row in enumerate(URL_RULE_CASES)],
        "n INT, url STRING",
    )
    urls_df = with_passthrough_columns(urls_df).withColumn("Host", F.lit("stale"))
    classified_df = classify_urls(
        urls_df, compute_host_reputation(urls_df, F.lit(None)), jobs.URL_RULES
    )
    actual = (
        classified_df.orderBy("n")
        .select("url", "host", "path", "rule", "verdict")
        .collect()
    )
    assert [tuple(row) for row in actual] == URL_RULE_CASES
    assert preserves_passthrough_columns(classified_df)


def test_extracts_suffix_and_registered_domain_from_host(spark):
    expected = {
        "me@a.b.example.org.:8080": ("org", "example.org"),
        "shop.example.co.uk": ("co.uk", "example.co.uk"),
        "10.1.2.3:80": ("", "10.1.2.3"),
        "localhost": ("localhost", "localhost"),
        "": ("", ""),
    }
    hosts_df = create_local_df(spark, [(host,) for host in expected], "host STRING")
    actual_df = hosts_df.select(
        "host",
        *extract_suffix_and_domain(normalize_host(F.col("host")), COMPOUND_SUFFIXES),
    )
    assert {
        host: (suffix, domain) for host, suffix, domain in actual_df.collect()
    } == expected


def test_reputation_is_pooled_within_a_domain(spark, any_size):
    counts_by_host = {
        f"h{n}.good{d}.org": (n % 3, 30, 0) for n in range(6) for d in range(5)
    }
    counts_by_host |= {f"h{n}.farm.org": (30, n % 3, 0) for n in range(6)}
    counts_by_host |= {
        "unlucky.good0.org": (2, 0, 0),
        "new.farm.org": (0, 0, 1),
        "new.other.org": (0, 0, 1),
    }
    pages_df = make_pages_df(spark, counts_by_host)
    rules = [UrlRule("allow", "h0.farm.org"), UrlRule("allow", "h1.good1.org")]
    rules.append(UrlRule("block", "h1.good1.org"))
    classified_rows = classify_urls(
        pages_df, compute_host_reputation(pages_df, F.col("bad")), rules
    ).collect()
    assert len(classified_rows) == sum(map(sum, counts_by_host.values()))
    blocked_hosts = {row.host for row in classified_rows if row.verdict == "block"}
    assert blocked_hosts == {f"h{n}.farm.org" for n in range(1, 6)} | {
        "new.farm.org",
        "h1.good1.org",
    }


def test_large_spam_host_does_not_dominate_domain_reputation(spark):
    counts_by_host = {f"h{n}.blogs.org": (1, 19, 0) for n in range(12)}
    pages_df = make_pages_df(
        spark,
        counts_by_host | {"spam.blogs.org": (5000, 0, 0), "new.blogs.org": (0, 0, 1)},
    )
    reputation = collect_by_id(compute_host_reputation(pages_df, F.col("bad")), "site")
    assert reputation["spam.blogs.org"].lower_bound > 0.99
    assert reputation["new.blogs.org"].bad_rate < 0.3


def test_shrinkage_estimates_have_lower_mse_than_raw_rates(spark):
    rng = np.random.default_rng(1)
    true_rates = {}
    counts_by_host = {}
    for domain, domain_mean in enumerate(rng.beta(2, 4, 30)):
        for host, rate in enumerate(
            rng.beta(20 * domain_mean, 20 * (1 - domain_mean), 15)
        ):
            n_bad = int(rng.binomial(6, rate))
            (
                true_rates[f"h{host}.d{domain}.org"],
                counts_by_host[f"h{host}.d{domain}.org"],
            ) = rate, (n_bad, 6 - n_bad)
    reputation = collect_by_id(
        compute_host_reputation(make_pages_df(spark, counts_by_host), F.col("bad")),
        "site",
    )
    shrinkage_mse = np.mean(
        [(reputation[host].bad_rate - true_rates[host]) ** 2 for host in counts_by_host]
    )
    assert shrinkage_mse < 0.35 * np.mean(
        [
            (counts_by_host[host][0] / 6 - true_rates[host]) ** 2
            for host in counts_by_host
        ]
    )
    assert (
        np.mean(
            [
                reputation[host].lower_bound <= true_rates[host]
                for host in counts_by_host
            ]
        )
        > 0.88
    )


@pytest.mark.parametrize(
    "alpha, beta", [(1, 1), (3, 9), (40, 2), (500, 500), (0.5, 20), (9, 0.5)]
)
def test_lower_bound_approximates_beta_quantile(spark, alpha, beta):
    lower_bound = (
        spark.range(1)
        .select(beta_lower_bound(F.lit(alpha), F.lit(beta), 0.95))
        .first()[0]
    )
    rates = (np.arange(10**6) + 0.5) / 10**6
    log_density = (alpha - 1) * np.log(rates) + (beta - 1) * np.log1p(-rates)
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    expected = rates[np.searchsorted(cumulative_mass, 0.05 * cumulative_mass[-1])]
    assert lower_bound == pytest.approx(expected, abs=0.01)


def test_junk_detection_uses_only_visible_text(spark):
    text = generate_text(1, 80)
    expected = {
        f"<p>{text}</p><style>#a{{}} {'#*' * 99}</style>": False,
        f"<nav>{text}</nav><script>a='</p>{text}'</script><!-- {text} --><p>Hi</p>": True,
        f"<p>{text.replace(' ', ' | ')}</p>": True,
        "<script><" * 20_000: True,
        "": True,
        None: None,
    }
    html_df = create_local_df(spark, [(page,) for page in expected], "html STRING")
    assert (
        dict(html_df.select("html", is_junk_page(F.col("html"))).collect()) == expected
    )


def test_url_verdicts_job_classifies_every_page(spark, medium):
    rows_by_page_id = collect_by_id(jobs.url_verdicts(spark, medium), "page_id")
    assert set(rows_by_page_id) == {page["page_id"] for page in load(medium, "pages")}
    assert {row.verdict for row in rows_by_page_id.values()} == {"allow", "block"}
    assert all(
        0 <= row.lower_bound <= row.bad_rate < 1 for row in rows_by_page_id.values()
    )

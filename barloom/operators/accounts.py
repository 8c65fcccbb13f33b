"""Map free-text balance sheet line items to a standard chart of accounts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    last,
    length,
    lit,
    nullif,
    regexp_replace,
    regexp_substr,
    sequence,
    struct,
    substring,
    transform,
    try_element_at,
    try_multiply,
    when,
)

from barloom.functions.text import remove_whitespace
from barloom.operators.joins import join_summary
from barloom.operators.statements import (
    TERM_PREFIX,
    parse_amount,
    cells,
    unit_multiplier,
)

# Standard chart of accounts: section -> account -> label aliases that companies use.
CHART_OF_ACCOUNTS = {
    "assets": {
        "current_assets": ("유동자산",),
        "cash": ("현금", "현금및현금성자산", "현금및예치금"),
        "short_term_investments": ("단기금융상품", "단기투자자산"),
        "receivables": ("매출채권", "매출채권및기타채권", "외상매출금"),
        "inventories": ("재고자산",),
        "non_current_assets": ("비유동자산", "고정자산"),
        "long_term_investments": ("장기금융상품", "관계기업투자", "투자부동산"),
        "long_term_receivables": ("장기매출채권", "장기매출채권및기타채권"),
        "property_plant_equipment": ("유형자산",),
        "intangibles": ("무형자산", "영업권", "개발비", "R&D자산"),
        "deferred_tax_assets": ("이연법인세자산",),
        "total_assets": ("자산총계", "자산합계"),
    },
    "liabilities": {
        "current_liabilities": ("유동부채",),
        "payables": ("매입채무", "매입채무및기타채무", "외상매입금"),
        "short_term_debt": ("단기차입금", "유동성장기부채"),
        "non_current_liabilities": ("비유동부채", "고정부채"),
        "long_term_payables": ("장기매입채무", "장기매입채무및기타채무"),
        "long_term_debt": ("장기차입금", "사채"),
        "provisions": ("충당부채", "퇴직급여충당부채"),
        "deferred_tax_liabilities": ("이연법인세부채",),
        "total_liabilities": ("부채총계", "부채합계"),
    },
    "equity": {
        "share_capital": ("자본금",),
        "capital_surplus": ("자본잉여금", "주식발행초과금"),
        "retained_earnings": ("이익잉여금", "결손금"),
        "other_comprehensive_income": ("기타포괄손익누계액",),
        "non_controlling_interests": ("비지배지분",),
        "total_equity": ("자본총계", "자본합계"),
        "total_liabilities_and_equity": (
            "부채와자본총계",
            "부채및자본총계",
            "자본과부채총계",
        ),
    },
}
CURRENT, NON_CURRENT = "current", "non_current"
# Subtotal accounts, mapped to the maturity of the line items below them.
SUBTOTALS = {
    f"{maturity}_{section}": maturity
    for maturity in (CURRENT, NON_CURRENT)
    for section in ("assets", "liabilities")
}
# Current accounts, mapped to their non-current counterparts.
LONG_TERM_ACCOUNTS = {
    "short_term_investments": "long_term_investments",
    "receivables": "long_term_receivables",
    "payables": "long_term_payables",
    "short_term_debt": "long_term_debt",
}
# Keywords that give a label an explicit maturity, in order of precedence.
MATURITY_WORDS = {
    "비유동": NON_CURRENT,
    "유동": CURRENT,
    "단기": CURRENT,
    "장기": NON_CURRENT,
}
# Heading rows that start a balance sheet section.
SECTION_HEADINGS = {"자산": "assets", "부채": "liabilities", "자본": "equity"}

# Matches leading outline numbers, and bracketed notes anywhere in a label.
_LABEL_NOISE_PATTERN = (
    r"\A(?:[0-9]+|[IVXⅠ-Ⅻ]+|[가나다라마바사아자차카타파하])[.)]|\([^()]*\)|\[[^\[\]]*\]"
)


def normalise_label(row_key: Column) -> Column:
    """Strip whitespace, numbering and notes from a row key, so ``Ⅰ. 유 동 자 산 (주석 4)`` becomes ``유동자산``."""
    return regexp_replace(remove_whitespace(row_key), _LABEL_NOISE_PATTERN, "")


def _look_up(mapping: Mapping[str, str], key: Column) -> Column:
    return try_element_at(
        create_map(*(lit(part) for pair in mapping.items() for part in pair)), key
    )


def _account_level(account: Column) -> Column:
    return (
        when(account.startswith("total_"), "total")
        .when(account.isin(*SUBTOTALS), "subtotal")
        .otherwise("detail")
    )


def _character_bigrams(label: Column) -> Column:
    padded = concat(lit("^"), label, lit("$"))
    starts = sequence(lit(1), length(label) + 1)
    return array_distinct(transform(starts, lambda start: substring(padded, start, 2)))


def _find_best_matches(labels: DataFrame, min_similarity: float) -> DataFrame:
    """Match each distinct label and section to that section's closest alias (Dice similarity on character bigrams).

    Labels are joined to the chart of accounts on shared bigrams. The chart is a constant, so it is broadcast.
    Totals and subtotals require an exact match, because a line with a merely similar label is one of their components.
    """
    entries = [
        struct(
            lit(section).alias("home"),
            lit(account).alias("account"),
            lit(alias).alias("wording"),
        )
        for section, accounts in CHART_OF_ACCOUNTS.items()
        for account, aliases in accounts.items()
        for alias in aliases
    ]
    chart = labels.sparkSession.tvf.inline(array(*entries))

    def explode_bigrams(df: DataFrame, col_name: str) -> DataFrame:
        bigrams = _character_bigrams(col(col_name))
        return df.withColumn(f"{col_name}_pairs", array_size(bigrams)).withColumn(
            "pair", explode(bigrams)
        )

    return (
        explode_bigrams(labels, "label")
        .join(broadcast(explode_bigrams(chart, "wording")), "pair")
        .filter(col("section").isin(col("home"), lit("")))
        .groupBy("label", "section", "home", "account", "wording")
        .agg(
            (2 * count("*") / F.max(col("label_pairs") + col("wording_pairs"))).alias(
                "similarity"
            )
        )
        .filter(col("similarity") >= min_similarity)
        .filter(
            (col("label") == col("wording"))
            | (_account_level(col("account")) == "detail")
        )
        .groupBy("label", "section")
        .agg(F.max(struct("similarity", "account", "home")).alias("best"))
    )


def map_accounts(sheets: DataFrame, min_similarity: float = 0.65) -> DataFrame:
    """Map each line item of each reporting period to a standard ``account``, with its amount in won.

    ``matched_by`` is ``wording`` for an exact match in the chart and ``similarity`` for a fuzzy match. Unmatched
    lines fall back to the ``other_`` account of their ``section``, or are ``unmapped`` if they have no section.
    Matching runs once per distinct label, however many sheets use it.

    ``maturity`` comes from the line's label if stated, and otherwise from the subtotal above it. ``level`` is
    ``total``, ``subtotal`` or ``detail``; detail rows can be summed without double counting.
    """
    label = col("label")
    running_window = Window.partitionBy("url").orderBy("row_no")
    # The maturity to forward-fill from each label to the lines below it. Totals and headings reset it.
    maturity_by_label = dict.fromkeys(SECTION_HEADINGS, "") | {
        alias: SUBTOTALS.get(account, "")
        for accounts in CHART_OF_ACCOUNTS.values()
        for account, aliases in accounts.items()
        for alias in aliases
        if account in SUBTOTALS or account.startswith("total_")
    }
    explicit_maturities = (
        when(label.contains(keyword), maturity)
        for keyword, maturity in MATURITY_WORDS.items()
    )
    # Repartition by URL before exploding sheets into cells, so the window does not shuffle the exploded rows.
    lines = (
        cells(
            sheets.repartition("url"),
            "stock_code",
            unit_multiplier().alias("multiplier"),
        )
        .withColumn("label", normalise_label(col("row_key")))
        .withColumn("heading", _look_up(SECTION_HEADINGS, label))
        .withColumn(
            "section",
            coalesce(last("heading", ignorenulls=True).over(running_window), lit("")),
        )
        .withColumn(
            "maturity",
            last(_look_up(maturity_by_label, label), ignorenulls=True).over(
                running_window
            ),
        )
        .withColumn(
            "maturity", coalesce(*explicit_maturities, nullif("maturity", lit("")))
        )
        .filter(
            col("heading").isNull()
            & (label != "")
            & col("col_name").startswith(TERM_PREFIX)
        )
    )
    matches = _find_best_matches(
        lines.select("label", "section").distinct(), min_similarity
    )
    section = coalesce("best.home", nullif("section", lit("")))
    matched_by = (
        when(col("best.similarity") == 1, "wording")
        .when(col("best").isNotNull(), "similarity")
        .when(section.isNotNull(), "section")
        .otherwise("unmapped")
    )
    matched_account = col("best.account")
    maturity = col("maturity")
    account = coalesce(
        when(maturity == NON_CURRENT, _look_up(LONG_TERM_ACCOUNTS, matched_account)),
        when(
            maturity == CURRENT,
            _look_up(
                {long: short for short, long in LONG_TERM_ACCOUNTS.items()},
                matched_account,
            ),
        ),
        matched_account,
        concat(concat_ws("_", lit("other"), maturity, lit("")), section),
    )
    return join_summary(lines, matches, ["label", "section"], "left").select(
        "url",
        "stock_code",
        "row_no",
        "col_no",
        regexp_substr("col_name", lit("[0-9]+")).try_cast("int").alias("term_no"),
        "row_key",
        section.alias("section"),
        maturity,
        account.alias("account"),
        _account_level(matched_account).alias("level"),
        matched_by.alias("matched_by"),
        "best.similarity",
        try_multiply(parse_amount(col("cell")), col("multiplier")).alias("amount_won"),
    )

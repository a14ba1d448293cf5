"""Fixed schemas of the market-data feeds.

Column names keep the spellings of the upstream feeds (``fillingDate`` in
statements against ``filingDate`` in trades, ``analystRatingsbuy``,
``epsdiluted``, ``numberAnalyst...`` against ``numberAnalysts...``).
"""

from pyspark.sql import types as T


def _schema(ddl_fields):
    return T.StructType([T.StructField(n, t, True) for n, t in ddl_fields])


S, D, L, F, B = T.StringType(), T.DateType(), T.LongType(), T.DoubleType(), T.BooleanType()

# Insider trades: the twelve columns of a filing row, in feed order.
TRADE_COLUMNS = ["change", "currency", "filingDate", "id", "isDerivative", "name", "share",
                 "source", "symbol", "transactionCode", "transactionDate", "transactionPrice"]
TRADES = _schema([("change", L), ("currency", S), ("filingDate", D), ("id", S),
                  ("isDerivative", B), ("name", S), ("share", L), ("source", S), ("symbol", S),
                  ("transactionCode", S), ("transactionDate", D), ("transactionPrice", F)])

# Monthly analyst rating counts, in feed order.
RATING_COUNTS = ["analystRatingsbuy", "analystRatingsHold", "analystRatingsSell",
                 "analystRatingsStrongSell", "analystRatingsStrongBuy"]
RATINGS = _schema([("symbol", S), ("date", D)] + [(c, L) for c in RATING_COUNTS])

# Consensus estimates: twenty numeric fields, in feed order.
ESTIMATE_FIELDS = [
    "estimatedRevenueLow", "estimatedRevenueHigh", "estimatedRevenueAvg",
    "estimatedEbitdaLow", "estimatedEbitdaHigh", "estimatedEbitdaAvg",
    "estimatedEbitLow", "estimatedEbitHigh", "estimatedEbitAvg",
    "estimatedNetIncomeLow", "estimatedNetIncomeHigh", "estimatedNetIncomeAvg",
    "estimatedSgaExpenseLow", "estimatedSgaExpenseHigh", "estimatedSgaExpenseAvg",
    "estimatedEpsAvg", "estimatedEpsHigh", "estimatedEpsLow",
    "numberAnalystEstimatedRevenue", "numberAnalystsEstimatedEps",
]
_DOUBLE_ESTIMATES = {"estimatedEpsAvg", "estimatedEpsHigh", "estimatedEpsLow"}
ESTIMATES = _schema([("symbol", S), ("date", D)]
                    + [(c, F if c in _DOUBLE_ESTIMATES else L) for c in ESTIMATE_FIELDS])

# Reported income statements: 38 fields, in feed order.
INCOME = _schema([
    ("date", D), ("symbol", S), ("reportedCurrency", S), ("cik", S), ("fillingDate", D),
    ("acceptedDate", T.TimestampNTZType()), ("calendarYear", S), ("period", S),
    ("revenue", L), ("costOfRevenue", L), ("grossProfit", L), ("grossProfitRatio", F),
    ("researchAndDevelopmentExpenses", L), ("generalAndAdministrativeExpenses", L),
    ("sellingAndMarketingExpenses", L), ("sellingGeneralAndAdministrativeExpenses", L),
    ("otherExpenses", L), ("operatingExpenses", L), ("costAndExpenses", L),
    ("interestIncome", L), ("interestExpense", L), ("depreciationAndAmortization", L),
    ("ebitda", L), ("ebitdaratio", F), ("operatingIncome", L), ("operatingIncomeRatio", F),
    ("totalOtherIncomeExpensesNet", L), ("incomeBeforeTax", L), ("incomeBeforeTaxRatio", F),
    ("incomeTaxExpense", L), ("netIncome", L), ("netIncomeRatio", F), ("eps", F),
    ("epsdiluted", F), ("weightedAverageShsOut", L), ("weightedAverageShsOutDil", L),
    ("link", S), ("finalLink", S),
])
# The reported measures the filing models use, in model order.
INCOME_MEASURES = ["revenue", "sellingGeneralAndAdministrativeExpenses", "ebitda",
                   "epsdiluted", "eps", "netIncome"]

PRICES = _schema([("symbol", S), ("price_date", D), ("open", F), ("high", F), ("low", F),
                  ("close", F), ("adj_close", F), ("volume", L)])

COMPANIES = _schema([("symbol", S), ("cik", S), ("company_name", S), ("exchange", S),
                     ("currency", S), ("listed_on", D), ("delisted_on", D)])

QUESTIONS = _schema([("request_id", L), ("asked_at", T.TimestampType()), ("question", S)])
REPLIES = _schema([("request_id", L), ("replied_at", T.TimestampType()), ("reply", S)])

TABLE_SCHEMAS = {
    "insider_trades": TRADES,
    "analyst_ratings": RATINGS,
    "analyst_estimates": ESTIMATES,
    "income_statements": INCOME,
    "daily_prices": PRICES,
    "listed_companies": COMPANIES,
    "chat_questions": QUESTIONS,
    "chat_replies": REPLIES,
}

"""Shared DuckDB SQL fragments used to build the reference queries."""

BAR_COLUMNS = "xchange, symbol, trade_date, open, high, low, close, volume"
MEASURE_COLUMNS = """prev_close, open, close, day_low, day_high, volume, low_52w, high_52w, avg_volume_30d,
    avg_volume_10d, close_change_52w, moving_avg_200d, moving_avg_50d"""
HAS_VALID_KEY = "symbol IS NOT NULL AND trade_date IS NOT NULL"
MONTH = "strftime(trade_date, '%Y-%m')"
VERSION_ORDER_DESC = ", ".join(
    f"{column} DESC NULLS LAST" for column in ("volume", "close", "high", "low", "open")
)
FIRST_DELIVERY_ORDER = f"arrived_at, file_id, {VERSION_ORDER_DESC}"
LAST_DELIVERY_ORDER = "arrived_at DESC, file_id DESC, line_no DESC"


def cents(price: str) -> str:
    return f"CAST(CAST({price} AS DECIMAL(18,2)) * 100 AS BIGINT)"


def relative_change(start: str, end: str, scale: int = 100) -> str:
    return f"{scale} * ({cents(end)} - {cents(start)}) / nullif({cents(start)}, 0)"


def change_sort_key(start: str, end: str) -> str:
    """Return SQL for an integer sort key that orders relative changes without rounding error."""
    return f"({cents(end)} - {cents(start)}) * CAST('{10**24}' AS HUGEINT) // nullif({cents(start)}, 0)"


def rounded_divide(dividend: str, divisor: str) -> str:
    """Return SQL for integer division, rounding half away from zero."""
    abs_quotient = f"(2 * abs(CAST({dividend} AS HUGEINT)) + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    return f"CAST(sign({dividend}) * sign({divisor}) * ({abs_quotient}) AS BIGINT)"


def rounded_change(start: str, end: str, data_type: str = "DECIMAL(14,2)") -> str:
    basis_points = rounded_divide(
        f"10000 * ({cents(end)} - {cents(start)})", cents(start)
    )
    return f"TRY_CAST({basis_points} * 0.01 AS {data_type})"


def deduplicate(relation: str, order_by: str, where: str = "true") -> str:
    return f"""(SELECT * FROM {relation} WHERE {where}
        QUALIFY row_number() OVER (PARTITION BY xchange, symbol, trade_date ORDER BY {order_by}) = 1)"""


def top_ten(relation: str, partition_by: str, order_by: str, columns: str) -> str:
    return f"""SELECT {partition_by}, CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS INT) AS position,
        {columns} FROM {relation} QUALIFY position <= 10"""


def top_movers(relation: str, partition_by: str, start: str, end: str) -> str:
    movers = f"""(SELECT *, if({end} > {start}, 'gainer', 'loser') AS side FROM {relation}
        WHERE {start} > 0 AND {end} > 0 AND {start} <> {end})"""
    columns = f"symbol, {start}, {end}, {relative_change(start, end)} AS change_pct"
    return top_ten(
        movers,
        f"{partition_by}, side",
        f"abs({change_sort_key(start, end)}) DESC, symbol",
        columns,
    )


def traded_bars(history: str = "bar_history") -> str:
    return deduplicate(history, VERSION_ORDER_DESC, f"{HAS_VALID_KEY} AND volume > 0")


def sessions(history: str = "bar_history") -> str:
    return f"(SELECT DISTINCT xchange, trade_date FROM {history} WHERE {HAS_VALID_KEY} AND volume > 0)"


def anchors(exchange_dates: str, history: str = "bar_history") -> str:
    """Return SQL for the lookback anchor dates of each exchange and trade date in ``exchange_dates``."""
    anchor_columns = ", ".join(
        f"coalesce(max(s.trade_date) FILTER (s.trade_date <= d.trade_date - {offset}), d.trade_date - {offset}) AS anchor_{offset}"
        for offset in (1, 9, 29, 49, 199, 365)
    )
    return f"""(SELECT d.xchange, d.trade_date, {anchor_columns}
        FROM {exchange_dates} d
        LEFT JOIN {sessions(history)} s ON s.xchange = d.xchange AND s.trade_date >= d.trade_date - 370
        GROUP BY d.xchange, d.trade_date)"""


def lookback_measures(history: str = "bar_history", dates: str = "true") -> str:
    """Return a range join that computes lookback ranges and averages for traded bars matching the ``dates`` filter."""

    def trailing_avg(expr: str, offset_days: int) -> str:
        filtered_arg = f"({expr}) FILTER (b.trade_date >= a.anchor_{offset_days})"
        return rounded_divide(f"sum{filtered_arg}", f"count{filtered_arg}")

    return f"""(WITH bars AS MATERIALIZED {traded_bars(history)}
        SELECT d.xchange, d.symbol, d.trade_date, a.anchor_1, a.anchor_365,
            d.open, d.close, d.low AS day_low, d.high AS day_high, d.volume,
            min(b.low) AS low_52w, max(b.high) AS high_52w,
            min(b.low) FILTER (b.trade_date < d.trade_date) AS earlier_low,
            max(b.high) FILTER (b.trade_date < d.trade_date) AS earlier_high,
            {trailing_avg("b.volume", 29)} AS avg_volume_30d,
            {trailing_avg("b.volume", 9)} AS avg_volume_10d,
            CAST({trailing_avg(cents("b.close"), 199)} * 0.01 AS DECIMAL(9,2)) AS moving_avg_200d,
            CAST({trailing_avg(cents("b.close"), 49)} * 0.01 AS DECIMAL(9,2)) AS moving_avg_50d
        FROM (SELECT * FROM bars run WHERE {dates}) d
        JOIN {anchors(sessions("bars"), "bars")} a USING (xchange, trade_date)
        JOIN bars b ON b.xchange = d.xchange AND b.symbol = d.symbol
            AND b.trade_date BETWEEN a.anchor_365 AND d.trade_date
        GROUP BY ALL)"""


def statistics(history: str = "bar_history", dates: str = "true") -> str:
    return f"""SELECT m.xchange, m.symbol, m.trade_date, p.close AS prev_close, m.open, m.close, day_low, day_high,
            m.volume, low_52w, high_52w, avg_volume_30d, avg_volume_10d,
            if(y.symbol IS NULL, 0, {rounded_change("y.close", "m.close")}) AS close_change_52w,
            moving_avg_200d, moving_avg_50d
        FROM {lookback_measures(history, dates)} m
        JOIN {traded_bars(history)} p
            ON p.xchange = m.xchange AND p.symbol = m.symbol AND p.trade_date = m.anchor_1
        LEFT JOIN {traded_bars(history)} y
            ON y.xchange = m.xchange AND y.symbol = m.symbol AND y.trade_date = m.anchor_365"""


def _parse_text_field(index: int) -> str:
    return f"nullif(nullif(fields[{index}], ''), '*')"


def _parse_price_field(index: int) -> str:
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    validated_field = f"if(regexp_full_match(fields[{index}], '{number_pattern}'), fields[{index}], NULL)"
    return f"TRY_CAST(TRY_CAST({validated_field} AS DECIMAL(18,2)) AS DECIMAL(9,2))"


def _parse_count_field(index: int) -> str:
    return f"TRY_CAST(if(regexp_full_match(fields[{index}], '[+-]?[0-9]+'), fields[{index}], NULL) AS BIGINT)"


def _split_lines(relation: str, separator: str) -> str:
    return f"(SELECT *, string_split(line, {separator}) AS fields FROM {relation} WHERE trim(line, ' ') <> '')"


def with_trade_date(relation: str) -> str:
    date_text = "trim(left(tdate, 11), ' ')"
    is_valid = f"regexp_full_match({date_text}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') AND right({date_text}, 4) <> '0000'"
    return f"(SELECT *, if({is_valid}, CAST(try_strptime({date_text}, '%d-%b-%Y') AS DATE), NULL) AS trade_date FROM {relation})"


def history_with_first_loads(
    landed_bars: str, where: str = "true", history: str = "bar_history"
) -> str:
    return f"""(SELECT {BAR_COLUMNS} FROM {history}
        UNION ALL
        SELECT {BAR_COLUMNS} FROM {deduplicate(landed_bars, FIRST_DELIVERY_ORDER, where)} n
        ANTI JOIN {history} h ON h.xchange = n.xchange
            AND h.symbol IS NOT DISTINCT FROM n.symbol AND h.trade_date IS NOT DISTINCT FROM n.trade_date)"""


def records(relation: str) -> str:
    return f"""(SELECT xchange, trade_date, {_parse_text_field(1)} AS symbol, {_parse_price_field(2)} AS prev_close, {_parse_price_field(3)} AS open,
        {_parse_price_field(4)} AS close, {_parse_text_field(5)} AS day_range, {_parse_count_field(6)} AS volume, {_parse_text_field(7)} AS year_range,
        {_parse_count_field(8)} AS avg_30d_volume, {_parse_count_field(9)} AS avg_10d_volume, {_parse_text_field(10)} AS chg_52w_volume,
        {_parse_price_field(11)} AS moving_200d_avg, {_parse_price_field(12)} AS moving_50d_avg, line, fields
        FROM (SELECT * REPLACE ([if(field LIKE '''%''', field[2:-2], field) FOR field IN fields] AS fields)
            FROM {_split_lines(relation, "','")}))"""


DEDUPLICATED_BARS = deduplicate("bar_history", VERSION_ORDER_DESC, HAS_VALID_KEY)
TRADED_BARS = traded_bars()
SESSIONS = sessions()
LANDED_BARS = with_trade_date("landing_bars")
LAST_LANDED_BARS = deduplicate(LANDED_BARS, LAST_DELIVERY_ORDER, HAS_VALID_KEY)

SESSION_PAIRS = f"""(SELECT b.*, s.previous_session, p.close AS prev_close
    FROM {TRADED_BARS} b
    JOIN (SELECT *, lag(trade_date) OVER (PARTITION BY xchange ORDER BY trade_date) AS previous_session
        FROM {SESSIONS}) s USING (xchange, trade_date)
    JOIN {TRADED_BARS} p ON p.xchange = b.xchange AND p.symbol = b.symbol AND p.trade_date = s.previous_session)"""
RETURNS = f"""(SELECT *, {relative_change("prev_close", "close", scale=1)} AS daily_return
    FROM {SESSION_PAIRS} WHERE prev_close > 0 AND close > 0)"""

SYMBOLS = """(SELECT 'NASDAQ' AS xchange, symbol, company FROM nasdaq_symbols
    UNION ALL SELECT 'NYSE', symbol, company FROM nyse_symbols)"""
LISTINGS = f"(SELECT xchange, symbol, min(company) AS company FROM {SYMBOLS} WHERE symbol IS NOT NULL GROUP BY ALL)"

SPOOL_ROWS = f"""(SELECT xchange, arrived_at, file_id, {_parse_text_field(1)} AS symbol, {_parse_text_field(2)} AS tdate,
    {_parse_price_field(3)} AS open, {_parse_price_field(4)} AS high, {_parse_price_field(5)} AS low, {_parse_price_field(6)} AS close, {_parse_count_field(7)} AS volume
    FROM {_split_lines("spool_lines", "','")})"""
NEXT_SYMBOLS = f"""(SELECT xchange, {_parse_text_field(1)} AS symbol, {_parse_text_field(2)} AS company
    FROM {_split_lines("symbol_list_lines", "chr(9)")})"""
RECORDS = records("statistics_lines")
RECORD_LINE = """array_to_string([coalesce(field, '*') FOR field IN [
        symbol, prev_close::VARCHAR, open::VARCHAR, close::VARCHAR,
        '''' || day_low || '-' || day_high || '''',
        volume::VARCHAR,
        '''' || regexp_replace(low_52w::VARCHAR, '0$', '')
            || '-' || regexp_replace(high_52w::VARCHAR, '0$', '') || '''',
        printf('%010d', avg_volume_30d), printf('%010d', avg_volume_10d),
        '''' || if(close_change_52w < 0, '', '+') || close_change_52w || '''',
        printf('%09.2f', moving_avg_200d), printf('%09.2f', moving_avg_50d),
        '''' || xchange || '''', '''' || trade_date || '''']], ',')"""

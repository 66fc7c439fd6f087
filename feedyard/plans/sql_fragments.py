"""Reference SQL building blocks (DuckDB dialect) for the jobs' own tests.

Each job that has a plain-SQL statement of its result keeps it as a constant
beside its Spark code; these helpers spell the shared rules (stripping,
decimal parsing, fiscal months, wire timestamps, net lines) once.
"""

from __future__ import annotations

# Unicode white space as stripped from labels and codes (RE2 syntax).
WS = r"[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def decimal(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '^{WS}*{DECIMAL}{WS}*$') THEN TRY_CAST({strip(x)} AS DOUBLE) END)"


def month(x: str) -> str:
    s = strip(x)
    return (
        f"(CASE WHEN regexp_matches({s}, '^(0[1-9]|1[0-2])\\.[0-9]{{4}}$') "
        f"THEN make_date(CAST(substr({s}, 4, 4) AS INT), CAST(substr({s}, 1, 2) AS INT), 1) "
        f"WHEN regexp_matches({s}, '^[0-9]{{4}}-(0[1-9]|1[0-2])$') "
        f"THEN make_date(CAST(substr({s}, 1, 4) AS INT), CAST(substr({s}, 6, 2) AS INT), 1) END)"
    )


def wire_ts(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
        f"THEN TRY_CAST(replace({x}, 'T', ' ') AS TIMESTAMP) END)"
    )


NET_LINES = (
    "SELECT *, "
    f"{month('CFISCALDDATES6F44DC8D81C7C41F')} AS month, "
    f"0.0 - {decimal("coalesce(KCZ38704318CAF9C0490E065D, '0')")} AS amount, "
    f"0.0 - {decimal("coalesce(KCZ206B9BDD38BC08F314528E, '0')")} AS cost, "
    f"{decimal("coalesce(KCZ80E56A9357921903E24583, '0')")} AS qty "
    "FROM invoice_lines "
    "WHERE CDSR_PROC_CATID IS DISTINCT FROM 'CA_2' "
    f"AND {month('CFISCALDDATES6F44DC8D81C7C41F')} IS NOT NULL"
)


def sales_target_rows(where: str) -> str:
    """invoice_lines rows matching ``where`` mapped to the 19 sales history columns."""
    def txt(c: str) -> str:
        return f"coalesce({c}, '')"

    def cut(c: str, n: int) -> str:
        return f"substr(coalesce({c}, ''), 1, {n})"

    def measure(c: str) -> str:
        return decimal(f"coalesce({c}, '0')")

    return (
        "SELECT "
        f"{txt('C1CINHUUIDsDOC_INV_DATE')} AS Invoice_Date, {txt('CCUSTOMER')} AS Customer, "
        f"{cut('C1CUSTOMERsCITY_NAME', 100)} AS City, {txt('CACCPERIOD')} AS Accounting_Period, "
        f"{txt('CCINHUUID')} AS Invoice, {strip(txt('CFISCALDDATES6F44DC8D81C7C41F'))} AS FiscalMonthYear, "
        f"{cut('CPRODUCT', 100)} AS Product, {txt('CPROFITCTR')} AS Profit_Center, "
        f"{txt('CSALESUNIT')} AS Sales_Unit, {txt('CZCE03SBUDES')} AS E03_SBU_Name, "
        f"0.0 - {measure('KCZ38704318CAF9C0490E065D')} AS VENTAS_US, "
        f"0.0 - {measure('KCZ206B9BDD38BC08F314528E')} AS COSTO_US, "
        f"{measure('KCZ80E56A9357921903E24583')} AS Cantidad_FacUS, "
        f"{cut('TCUSTOMER', 50)} AS Customer_Name, {txt('T1CUSTOMERsREGION_CODE')} AS State, "
        f"{txt('TCOUNTRY_CODE')} AS Country_Region, {cut('T1CINIUUIDsIP_PR_RC_UUID', 60)} AS Ship_To, "
        f"{cut('TRESPEMP', 50)} AS Person_Responsible, 'Dic 2025 en adelante' AS periodo_data "
        f"FROM invoice_lines WHERE {where}"
    )


def period_reload(labels: list[str], where: str, history: str = "sales_history") -> str:
    """History after replacing ``labels`` with the mapped rows matching ``where`` (nothing changes if none match)."""
    r = "(" + ", ".join(f"'{x}'" for x in labels) + ")"
    batch = sales_target_rows(where)
    return (
        f"WITH b AS ({batch}) "
        f"SELECT * FROM {history} WHERE (SELECT count(*) FROM b) = 0 OR FiscalMonthYear IS NULL "
        f"OR FiscalMonthYear NOT IN {r} UNION ALL SELECT * FROM b"
    )


def in_labels(labels: list[str]) -> str:
    return f"{strip('CFISCALDDATES6F44DC8D81C7C41F')} IN (" + ", ".join(f"'{x}'" for x in labels) + ")"


KEPT_CATEGORY = "CDSR_PROC_CATID IS DISTINCT FROM 'CA_2'"


def posted_since(ts: str) -> str:
    return f"coalesce({wire_ts('CPOSTDATE')} >= TIMESTAMP '{ts}', false)"

"""The six ERP report feeds, described as data.

Each spec lists the wire fields a load selects, how they map to target
columns, declared sink widths and the source-side selection. Codes that pick
a slice of a feed (process category, cost centre, books, business type, site,
category) are defaults that callers may override.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Sales feed: wire field -> target column, in target order (18 columns).
SALES_FIELD_MAP: dict[str, str] = {
    "C1CINHUUIDsDOC_INV_DATE": "Invoice_Date",
    "CCUSTOMER": "Customer",
    "C1CUSTOMERsCITY_NAME": "City",
    "CACCPERIOD": "Accounting_Period",
    "CCINHUUID": "Invoice",
    "CFISCALDDATES6F44DC8D81C7C41F": "FiscalMonthYear",
    "CPRODUCT": "Product",
    "CPROFITCTR": "Profit_Center",
    "CSALESUNIT": "Sales_Unit",
    "CZCE03SBUDES": "E03_SBU_Name",
    "KCZ38704318CAF9C0490E065D": "VENTAS_US",
    "KCZ206B9BDD38BC08F314528E": "COSTO_US",
    "KCZ80E56A9357921903E24583": "Cantidad_FacUS",
    "TCUSTOMER": "Customer_Name",
    "T1CUSTOMERsREGION_CODE": "State",
    "TCOUNTRY_CODE": "Country_Region",
    "T1CINIUUIDsIP_PR_RC_UUID": "Ship_To",
    "TRESPEMP": "Person_Responsible",
}
SALES_SELECT = list(SALES_FIELD_MAP)
# Filter-only fields: the source filters on them but never returns them.
SALES_POSTING_DATE = "CPOSTDATE"
SALES_CATEGORY = "CDSR_PROC_CATID"
SALES_PERIOD_FIELD = "CFISCALDDATES6F44DC8D81C7C41F"
SALES_AMOUNT_FIELD = "KCZ38704318CAF9C0490E065D"
SALES_COST_FIELD = "KCZ206B9BDD38BC08F314528E"
SALES_QTY_FIELD = "KCZ80E56A9357921903E24583"
SALES_FEED_COLUMNS = SALES_SELECT + [SALES_POSTING_DATE, SALES_CATEGORY]

SALES_MEASURES = ["VENTAS_US", "COSTO_US", "Cantidad_FacUS"]
# Measures whose sign is flipped on load (revenue arrives negative).
SALES_NEGATED = ["VENTAS_US", "COSTO_US"]
# Columns cut to their declared width before the load, in code points.
SALES_CUT_WIDTHS = {
    "City": 100,
    "Product": 100,
    "Ship_To": 60,
    "Customer_Name": 50,
    "Person_Responsible": 50,
}
# Declared text widths of the sales target, in code points.
SALES_DECLARED_WIDTHS = {
    "Invoice_Date": 25,
    "Customer": 10,
    "City": 100,
    "Accounting_Period": 10,
    "Invoice": 15,
    "FiscalMonthYear": 10,
    "Product": 100,
    "Profit_Center": 15,
    "Sales_Unit": 20,
    "E03_SBU_Name": 20,
    "Customer_Name": 50,
    "State": 20,
    "Country_Region": 10,
    "Ship_To": 60,
    "Person_Responsible": 50,
    "periodo_data": 50,
}
SALES_TARGET_COLUMNS = list(SALES_FIELD_MAP.values()) + ["periodo_data"]
# Constant tag written into every loaded sales row.
SALES_DATA_TAG = "Dic 2025 en adelante"
EXCLUDED_CATEGORY = "CA_2"

# Sales orders feed: wire field -> business name (fields not listed keep their name).
ORDERS_RENAME: dict[str, str] = {
    "CBP_INT_ID": "Customer",
    "TBP_INT_ID": "Account Name",
    "CYPCJYMI4Y_ZBRAND": "Brand",
    "CDOC_ID": "Sales Order",
    "TITM_UUID": "Sales Order Item",
    "TIPY_PRD_REC_PTY": "Ship-To",
    "CIPY_PRD_REC_ADR_CITY": "City of Ship-to",
    "CFISCALDDATES6F44DC8D81C7C41F": "FiscalMonthYear",
    "KCZ5F74283906DBF4CD07A5CA": "Valor Confirinv",
    "KCZFA7C12055DC98403D10CAA": "Valor OrdAbiertas (Con Inv)",
    "KCZ95857413FCAF0B77113DCF": "Valor Solicitado",
    "KCZ99DCD133A13F9D1408CD69": "Qty Solicitada",
    "KCZA9D6BCB37DDC4CFD5A793B": "Qty Confirinv",
    "KCZF90BF9555FB749DF9AC0DD": "Qty En Preparacion",
    "KCZE2B935894219245A1E8E77": "Qty BO",
    "KCIAV_INV_AMT_RC": "Invoiced Amount",
    "KCZF14889264B14B86AC3BFDE": "Valor BO",
    "TIPY_BUY_REGCD_N": "State",
    "CIPY_BUY_CTYNM_N": "City of Ship-to1",
    "CIPR_PRODUCT": "Product",
    "CIPY_PRD_REC_PTY": "Ship-To ID",
    "KCZC4CE47BAD42C81EA5B0D0F": "Valor Preparacion",
    "KCZB8AFD00C36F845A6715442": "Valor Confirmado",
    "KCZ998098F004AB32E2511CF5": "Qty Confirmada",
    "KCZB6013F9BB1AA840E860741": "Qty Facturada",
    "C1ITM_UUIDsDOC_S_APPROVAL": "posicion_prod1",
    "T1ITM_UUIDsDOC_S_APPROVAL": "posicion_prod2",
}
ORDERS_SELECT = [
    "CBP_INT_ID", "TBP_INT_ID", "CYPCJYMI4Y_ZBRAND", "CIPY_BUY_CTYNM_N", "CIPY_PRD_REC_ADR_CITY",
    "TDBA_DISTRCHN_CD", "CZCE03SBUDES", "CIPY_EMP_RSP_PTY", "TIPY_EMP_RSP_PTY",
    "CFISCALDDATES6F44DC8D81C7C41F", "CIPR_PRODUCT", "TIPR_PRODUCT", "CDOC_ID", "CITM_UUID", "TITM_UUID",
    "CIPY_PRD_REC_PTY", "TIPY_PRD_REC_PTY", "TIPY_BUY_REGCD_N", "KCIAV_INV_AMT_RC",
    "KCZE2B935894219245A1E8E77", "KCZB8AFD00C36F845A6715442", "KCZA9D6BCB37DDC4CFD5A793B",
    "KCZF90BF9555FB749DF9AC0DD", "KCZB6013F9BB1AA840E860741", "KCZ99DCD133A13F9D1408CD69",
    "KCZF14889264B14B86AC3BFDE", "KCZ5F74283906DBF4CD07A5CA", "KCZFA7C12055DC98403D10CAA",
    "KCZC4CE47BAD42C81EA5B0D0F", "KCZ998098F004AB32E2511CF5", "KCZ95857413FCAF0B77113DCF",
    "C1ITM_UUIDsDOC_S_APPROVAL", "T1ITM_UUIDsDOC_S_APPROVAL",
]
ORDERS_CREATED = "CDOC_CREATED_DT"
# Order measure fields (wire names).
ORDERS_MEASURES = [f for f in ORDERS_SELECT if f.startswith("K")]
ORDERS_DECLARED_WIDTHS = {"FiscalMonthYear": 10, "Customer": 20, "Sales Order": 20}
ORDERS_WINDOW_MONTHS = 7

COST_SELECT = ["CMATERIAL", "TMATERIAL", "CPERMEST", "TPERMEST", "CSETOFBKS", "FCVALPCOMP"]
COST_CENTRE = "250"
COST_BOOKS = "ZC01"

LOGISTICS_SELECT = [
    "CRELEASE_STATUS", "TRELEASE_STATUS", "CBUSINEERENCEF1ACB9534604A4D9", "CRELEASERENCE79EA4F7FDF174CDF",
    "CSTATUSERENCE8E2BEDA58262A7C0", "TSTATUSERENCE8E2BEDA58262A7C0", "CIDCONTERENCEFD3F50267033877F",
    "CPRODUCERENCE961D56D7A61936A0", "KCREQUESERENCEE7C71585BF4BFCEE", "CBUSINEERENCEBC7B6311A522DAAC",
]
LOGISTICS_RELEASE_DATE = "CRELEASERENCE79EA4F7FDF174CDF"
LOGISTICS_BUSINESS_TYPE = "CBUSINEERENCEBC7B6311A522DAAC"
LOGISTICS_PRODUCT = "CPRODUCERENCE961D56D7A61936A0"
LOGISTICS_QTY = "KCREQUESERENCEE7C71585BF4BFCEE"
LOGISTICS_TYPE_CODE = "114"
LOGISTICS_WINDOW_MONTHS = 6

DELIVERIES_SELECT = [
    "CID_TRANSPORTADORA_01", "CID_UBICACION_01", "CID_VERIFICACION_01", "CID_VEHICULO_01",
    "CID_FECHAPRIMERACITA", "CID_CAJAS_01", "CID_CITAS_ADICIONAL_01", "CID_CITAS_01", "CID_CONDUCTOR_01",
    "CID_CSAP_01", "CID_CUMPLIMIENTO_01", "CID_DIAS_ENTREGA_01", "CID_DIAS_SBD_01", "CID_ENTREGA_01",
    "CID_ESTADO_01", "CID_FE_01", "CID_FECHA_ENTREGA_01", "CID_FECHATRANSDESTINO", "CID_FGUIA_01",
    "CID_GUIA_01", "CID_HORA_ENTREGA_01", "CID_HUACALES_01", "CID_INDICADOR_01", "CID_MENTREGA_01",
    "CID_MOTIVOATRASO", "CID_NOMBRE_ENTREGA_01", "CID_NOMBRE_RECIBE_01", "CID_NOVEDAD_01", "CIBR_SLO_UUID",
    "CID_PLACAS_01", "CID_PROM_SERVICIO_01", "CID_RCSAP_01", "CDOC_INV_DATE",
]
DELIVERIES_INVOICE_DATE = "CDOC_INV_DATE"
DELIVERIES_WINDOW_MONTHS = 2

INVENTORY_PRODUCT = "CPRODUCT_ID"
INVENTORY_QTY = "KCZDF91AEE1AD2B1DE80EEC9B"
INVENTORY_SITE_FIELD = "PAR_SEL_SPA_ID"
INVENTORY_CATEGORY_FIELD = "PAR_SEL_CATEGORY"
INVENTORY_SITE = "250"
INVENTORY_CATEGORY = "14"
INVENTORY_PRODUCT_WIDTH = 40

#: Rows that the service returns in one page of a feed, unless the feed has its own number.
PAGE_SIZE = 5000


@dataclass(frozen=True)
class FeedSpec:
    """Where a feed's fields come from and how the source narrows it."""

    name: str
    select: list[str]
    page_size: int = PAGE_SIZE
    field_map: dict[str, str] = field(default_factory=dict)
    defaults: dict[str, str] = field(default_factory=dict)


FEEDS = {
    "sales": FeedSpec(
        "sales",
        SALES_SELECT,
        page_size=10_000,
        field_map=SALES_FIELD_MAP,
        defaults={f: ("0" if f.startswith("K") else "") for f in SALES_SELECT},
    ),
    "sales_orders": FeedSpec("sales_orders", ORDERS_SELECT),
    "product_cost": FeedSpec("product_cost", COST_SELECT),
    "logistics_3pl": FeedSpec("logistics_3pl", LOGISTICS_SELECT),
    "deliveries": FeedSpec("deliveries", DELIVERIES_SELECT),
    "inventory": FeedSpec(
        "inventory",
        [INVENTORY_PRODUCT, INVENTORY_QTY],
        page_size=50_000,
        field_map={INVENTORY_PRODUCT: "Product", INVENTORY_QTY: "Inventario_Disponible"},
        defaults={INVENTORY_PRODUCT: "", INVENTORY_QTY: "0"},
    ),
}

#: Feeds whose field types are found from their values, with the fields that are declared as text.
INFERRED_FEEDS: dict[str, list[str]] = {
    "sales_orders": ["CFISCALDDATES6F44DC8D81C7C41F", "CBP_INT_ID", "CDOC_ID"],
    "product_cost": [],
    "logistics_3pl": [],
    "deliveries": [],
}

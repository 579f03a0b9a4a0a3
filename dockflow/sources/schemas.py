"""Schemas of the input tables.

Except in the two link tables, the first column is non-null, unique and defines the arrival order.
All other columns may contain nulls, duplicates or orphaned foreign keys.
"""

# Dock receiving data, from the document store.
RECEIVING_TABLES = {
    "load_verification": {
        "scan_id": "bigint",
        "rec_load_id": "bigint",
        "prod_id": "bigint",
        "bus_un": "bigint",
        "qtt_chek": "bigint",
        "coll_date_time": "timestamp_ntz",
        "load_cr_date_time": "timestamp_ntz",
    },
    "scan_export": {"line_no": "bigint", "raw_line": "string"},
    "product_doc": {
        "doc_id": "bigint",
        "prod_id": "bigint",
        "family_name": "string",
        "supp": "string",
    },
    "supplier_doc": {
        "doc_id": "bigint",
        "supp_id": "bigint",
        "supp_leg_ent_name": "string",
    },
    "business_unit": {
        "doc_id": "bigint",
        "bus_un_id": "bigint",
        "bus_un_leg_ent_name": "string",
    },
    "inv_received_load": {
        "doc_id": "bigint",
        "rec_load_id": "bigint",
        "nf_key": "string",
        "nf_id": "bigint",
    },
}

# Delivery booking data, from the relational database.
BOOKING_TABLES = {
    "entrega": {
        "id": "bigint",
        "doca_id": "bigint",
        "data_agendamento": "timestamp_ntz",
        "veiculo_id": "bigint",
        "tipo_veiculo": "string",
        "tipo_carga": "string",
        "motorista_id": "bigint",
        "tipo_volume": "string",
        "quantidade_volume": "bigint",
        "status": "string",
    },
    "nota_fiscal": {"id": "bigint", "chave": "string"},
    "entrega_nota_fiscal": {"entrega_id": "bigint", "nota_fiscal_id": "bigint"},
    "entrega_pedido": {"entrega_id": "bigint", "numero_pedido": "string"},
    "nota_fiscal_item": {
        "item_id": "bigint",
        "nota_fiscal_id": "bigint",
        "descricao": "string",
        "tipo_embalagem": "string",
        "quantidade_vendida_embalagem": "bigint",
        "valor_embalagem": "decimal(18,2)",
    },
    "doca_atributo": {
        "row_id": "bigint",
        "doca_id": "bigint",
        "atributo": "string",
        "valor": "string",
    },
}

TABLES = {**RECEIVING_TABLES, **BOOKING_TABLES}

# Common join keys.
LOAD_ID = "rec_load_id"
DELIVERY_ID = "entrega_id"
INVOICE_ID = "nota_fiscal_id"
DOCK_ID = "doca_id"

# These IDs are only used in comparisons, so they are not cast if the source stores them as strings.
ID_COLUMNS = {
    *(LOAD_ID, "prod_id", "bus_un", "bus_un_id", "supp_id", "nf_id"),
    *("id", DELIVERY_ID, INVOICE_ID, DOCK_ID, "veiculo_id", "motorista_id"),
}

SCAN_COLUMNS = list(TABLES["load_verification"])
# Scans that match on all of these columns are duplicates.
SCAN_VALUE_COLUMNS = SCAN_COLUMNS[1:]

# Maps each table to its document store collection and document fields, in column order.
COLLECTIONS = {
    "load_verification": (
        "loadVerificationPrd",
        (
            "_id",
            "recLoadId",
            "prodId",
            "busUn",
            "qttChek",
            "collDateTime",
            "loadCrDateTime",
        ),
    ),
    "product_doc": ("product", ("_id", "prodId", "familyName", "supp")),
    "supplier_doc": ("supplier", ("_id", "suppId", "suppLegEntName")),
    "business_unit": ("businessUnit", ("_id", "busUnId", "busUnLegEntName")),
    "inv_received_load": ("invReceivedLoadsPrd", ("_id", "recLoadId", "nfKey", "nfId")),
}

# Values of entrega.status.
BOOKED = "AGENDADA"
FINISHED = "FINALIZADA"
CANCELLED = "CANCELADA"
NO_SHOW = "NAO_COMPARECEU"

# Values of doca_atributo.atributo.
VEHICLE_TYPE = "tipo_veiculo"
CARGO_TYPE = "tipo_carga"
FEATURE = "caracteristica"


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())

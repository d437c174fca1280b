"""Status codes and lookup values used in the stored tables and XML feeds."""

# Invoice statuses.
PENDING = "PENDIENTE"
PAID = "PAGADO"
VOID = "ANULADA"

# Service order types and statuses, and the resulting water service statuses.
DISCONNECTION = "CORTE"
RECONNECTION = "RECONEXION"
ORDER_OPEN = "ABIERTA"
ORDER_CLOSED = "CERRADA"
WATER_ACTIVE = "ACTIVO"
WATER_DISCONNECTED = "CORTADO"

# Charge concepts and their ids in the feeds.
WATER = "AGUA"
LICENCE = "PATENTE"
TAX = "IMPUESTO"
GARBAGE = "BASURA"
PARKS = "PARQUES"
INTEREST = "INTERESES"
RECURRING_CHARGES = (WATER, LICENCE, TAX, GARBAGE, PARKS)
CHARGE_CONCEPTS = {
    1: WATER,
    2: LICENCE,
    3: TAX,
    4: GARBAGE,
    5: PARKS,
    6: RECONNECTION,
    7: INTEREST,
}

# Meter movement types. The stored labels suggest the opposite sign: a credit lowers consumption
# and a debit raises it, so calculations use only the numeric code.
READING = 1
CREDIT = 2
DEBIT = 3
MOVEMENT_LABELS = {READING: "LECTURA", CREDIT: "INCREMENTO", DEBIT: "DECREMENTO"}

# Ownership and charge event types.
ASSOCIATE = 1
DISSOCIATE = 2

# Code lookups for the operations feed.
LAND_USES = {
    1: "residencial",
    2: "comercial",
    3: "industrial",
    4: "lote baldio",
    5: "agricola",
}
ZONES = {1: "residencial", 2: "agricola", 3: "bosque", 4: "industrial", 5: "comercial"}
PAYMENT_METHODS = {1: "Efectivo", 2: "Tarjeta"}

# Defaults that the portal stores or displays for missing values.
WEB_PAYMENT_METHOD = "WEB"
WEB_RECEIPT = "PAGO_PORTAL_WEB"
GENERAL_SERVICE = "Servicios municipales"
USER_ROLES = ("admin", "no-admin")

# Audit log: the property entity name, operation types, and placeholders for an unknown session.
PROPERTY_ENTITY = "Propiedad"
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
UNKNOWN_USER = "(desconocido)"
UNKNOWN_IP = "(sin-ip)"

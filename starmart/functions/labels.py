"""Fixed labels and code lists that the outputs must reproduce exactly."""

# Order statuses that do not count as a sale (everything else does, including
# refunded, pending and the 'desconocido' default).
INVALID_STATUSES = ("cancelled", "returned", "cancelado", "devuelto")

# Defaults written in place of blank text during cleaning.
BLANK_SEGMENT = "sin segmento"
BLANK_STATUS = "desconocido"
BLANK_CATEGORY = "sin categoría"

# Synthetic e-mail for customers delivered without one: cliente_<id>@sindatos.com
EMAIL_PREFIX = "cliente_"
EMAIL_DOMAIN = "@sindatos.com"

# Campaign recoding: the raw token and the category it becomes.
UNKNOWN_TOKEN = "unknown"
UNKNOWN_LABEL = "Sin Información"

# pdays value meaning "never contacted before".
NEVER_CONTACTED = 999

# Month-of-year dimension of the campaign: (id, code, Spanish name, number, quarter).
MONTHS = (
    (1, "jan", "Enero", 1, "Q1"),
    (2, "feb", "Febrero", 2, "Q1"),
    (3, "mar", "Marzo", 3, "Q1"),
    (4, "apr", "Abril", 4, "Q2"),
    (5, "may", "Mayo", 5, "Q2"),
    (6, "jun", "Junio", 6, "Q2"),
    (7, "jul", "Julio", 7, "Q3"),
    (8, "aug", "Agosto", 8, "Q3"),
    (9, "sep", "Septiembre", 9, "Q3"),
    (10, "oct", "Octubre", 10, "Q4"),
    (11, "nov", "Noviembre", 11, "Q4"),
    (12, "dec", "Diciembre", 12, "Q4"),
)

# Age bands: exclusive upper bounds and labels; the last label catches the rest (and NULL).
AGE_BOUNDS = (30, 40, 50, 60)
AGE_LABELS = ("18-29", "30-39", "40-49", "50-59", "60+")

# Call-length bands in seconds: exclusive upper bounds and labels; last catches the rest.
DURATION_BOUNDS = (60, 180, 300, 600)
DURATION_LABELS = ("< 1 min", "1-3 min", "3-5 min", "5-10 min", "10+ min")

# Outcome labels of a contact.
CONVERTED_LABEL = "Conversión"
NOT_CONVERTED_LABEL = "Sin conversión"

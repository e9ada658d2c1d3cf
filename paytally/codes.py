"""Payroll constants: load status codes, run types, cheque statuses and bank codes."""

# Load status codes, stored in the `codigoerror` columns.
ACCEPTED = 0
UNREADABLE_FILE = 700
MISSING_FILE = 701
MISSING_COLUMN = 702
LEAVER_NOT_ACTIVE = 703
INACTIVE_EMPLOYEE = 704
UNKNOWN_EMPLOYEE = 705
DUPLICATE_EMPLOYEE = 706
RUN_WITHOUT_TOTALS = 707
UNKNOWN_EARNING = 708
UNKNOWN_DEDUCTION = 709
SHEET_MISMATCH = 714
DUPLICATE_RUN = 716
TOO_MANY_TRANSFERS = 717
BAD_TRANSFER_WIDTH = 718
DUPLICATE_BATCH = 720
REUSED_PAY_DATE = 721
NO_NEW_RECORDS = 722
UNKNOWN_PERIOD = 724
BAD_STATEMENT_WIDTH = 725
BAD_STATEMENT_HEADER = 726
PERIOD_WITHOUT_PAYROLL = 726
INCOMPLETE_CHEQUE = 726
PERIOD_ALREADY_TRANSFERRED = 727
# These errors do not imply invalid content, so the next load retries the file.
NOT_RECEIVED = (UNREADABLE_FILE, MISSING_FILE)

# Run types (`nombre_nomina` in the registry). Others are generic payrolls that may add employees.
REGULAR = "Compuesta"
OFF_CYCLE = "Extraordinarios"
SEVERANCE = "Finiquitos"
CONTRACTORS = "Honorarios"

# Cheque statuses.
ISSUED = "creado"
CASHED = "cobrado"
RETURNED = "devuelto"
CANCELLED = "cancelado"

# Bank movement codes.
BATCH_SETTLED = "880"
CASHED_BY_CLEARING = "875"
CASHED_AT_BRANCH = "439"
RETURNED_BY_CLEARING = "874"
RETURNED_AT_BRANCH = "438"
PAYMENT_ORDER = "212"
INTERBANK_PAYMENT = "213"
CASHING_CODES = (CASHED_BY_CLEARING, CASHED_AT_BRANCH)
RETURN_CODES = (RETURNED_BY_CLEARING, RETURNED_AT_BRANCH)

# Input file types (`tipo_carga` in the load log).
TRANSFER_FILE = "Dispersion"
DAILY_STATEMENT = "EstadosCuenta"
MONTHLY_STATEMENT = "EstadosCuentaMensual"
CHEQUE_REGISTER = "Cheques"
CHEQUE_LISTING = "ListadoCheques"

"""Fixed names, domains and ranges of the heart-disease classifier.

These are parameters of the operators; the values here are the defaults the
classifier was built with.
"""

# The 13 clinical features, in model input order.
FEATURES = (
    "age", "sex", "cp", "trestbps", "chol", "fbs", "restecg",
    "thalach", "exang", "oldpeak", "slope", "ca", "thal",
)
LABEL = "target"
# Features and label together: the 14 columns that identify a clean row.
CLEAN_COLUMNS = FEATURES + (LABEL,)

# Numeric columns of the raw table (sex is free text there).
NUMERIC_COLUMNS = tuple(c for c in CLEAN_COLUMNS if c != "sex")

# The five continuous measurements.
CONTINUOUS = ("age", "trestbps", "chol", "thalach", "oldpeak")

# The eight coded columns.
CODED = ("sex", "cp", "fbs", "restecg", "exang", "slope", "ca", "thal")

# Sex text that maps to a code when the raw rows are encoded; anything else is null.
SEX_CODES = {"male": 1, "female": 0}
# Sex text that a scoring request counts as male; anything else is female.
REQUEST_MALE = "Male"

# Readable labels of the classes and of sex.
STATUS_LABELS = {0: "Sehat", 1: "Sakit Jantung"}
CLASS_LABELS = {0: "Sehat (0)", 1: "Sakit Jantung (1)"}
SEX_LABELS = {"male": "Male", "female": "Female"}

# Admitted domains (inclusive) of the raw labelled rows; sex must be a key of SEX_CODES.
DOMAINS = {
    "age": (20, 80),
    "cp": (0, 3),
    "trestbps": (94, 200),
    "chol": (126, 564),
    "fbs": (0, 1),
    "restecg": (0, 2),
    "thalach": (71, 202),
    "exang": (0, 1),
    "oldpeak": (0.0, 6.2),
    "slope": (0, 2),
    "ca": (0, 3),
    "thal": (0, 2),
    "target": (0, 1),
}

# Ranges seen in training; scoring clips the five continuous inputs to them.
CLAMP_RANGES = {
    "age": (29, 77),
    "trestbps": (94, 200),
    "chol": (126, 564),
    "thalach": (71, 202),
    "oldpeak": (0.0, 6.2),
}

# Request warnings, in order: (code, column, operator, bound), checked on raw values.
WARNING_RULES = (
    ("cp", "cp", "==", 3),
    ("ca", "ca", ">=", 2),
    ("thalach", "thalach", "<", 100),
    ("chol", "chol", "<", 150),
    ("trestbps", "trestbps", "<", 95),
)

# Risk factors, in order: (name, column, operator, bound); thalach is the clamped value.
RISK_FACTOR_RULES = (
    ("ca > 0", "ca", ">", 0),
    ("cp == 3", "cp", "==", 3),
    ("exang", "exang", "==", 1),
    ("oldpeak", "oldpeak", ">", 1.5),
    ("slope", "slope", "==", 0),
    ("thalach", "thalach", "<", 130),
)

# Risk bands by mean probability: strictly above 0.65 is high, above 0.4 medium.
BAND_HIGH = 0.65
BAND_MEDIUM = 0.4

# Decision thresholds are clipped to this interval.
THRESHOLD_CLIP = (0.15, 0.75)

# Split fractions: test first, then validation out of the rest.
TEST_FRACTION = 0.15
VALIDATION_FRACTION = 0.176
SEED = 42

# Network shape and training settings.
HIDDEN_UNITS = (32, 16)
DROPOUT = (0.4, 0.3)
L2_PENALTY = 0.01
LEARNING_RATE = 0.001
MIN_LEARNING_RATE = 1e-6
BATCH_SIZE = 16
MAX_EPOCHS = 300
STOP_PATIENCE = 30
RATE_PATIENCE = 12
RATE_FACTOR = 0.5
RATE_MIN_DELTA = 1e-4

# SVM search grid.
SVM_C_GRID = (0.1, 1.0, 10.0, 100.0)
SVM_GAMMAS = ("scale", "auto")
SVM_KERNELS = ("rbf", "linear")
N_FOLDS = 5
N_LANDMARKS = 300

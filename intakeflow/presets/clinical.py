"""Clinical preset: the intake form, its rules and the label tables.

Everything here is plain data. The operators are generic in column names and
take these values as arguments; jobs pass this preset by default.
"""

from __future__ import annotations

# The 15 cells of an intake form, in file order.
FORM_COLUMNS = [
    "edad", "sexo", "peso_kg", "altura_cm", "enfermedades_cronicas", "fumador", "embarazo",
    "motivo_principal", "duracion_sintomas", "intensidad_dolor", "fiebre_subjetiva",
    "dificultad_respiratoria_subjetiva", "tos", "contacto_covid_reciente", "hora_envio",
]

# Required fields, in the order their missing_field reasons are reported.
REQUIRED_FIELDS = [
    "edad", "sexo", "motivo_principal", "duracion_sintomas", "intensidad_dolor", "hora_envio",
]

# Text values that mean "missing" for validation (exact match, no trimming).
MISSING_TOKENS = ["nan", "NaN", "null", "NULL", "None", "NA", "N/A", "n/a", "<NA>"]

# Text values that mean "null" when coercing for the models (after trimming, any case).
NULL_LIKE_TOKENS = ["", "nan", "none", "null", "<na>"]

# Field rules in declared order. Integers carry inclusive bounds; enums a closed,
# case-sensitive domain. `nullable` fields report nothing when missing.
FIELD_RULES = [
    ("edad", {"type": "int", "min": 0, "max": 120, "nullable": False}),
    ("sexo", {"type": "enum", "values": ["M", "F", "Otro"], "nullable": False}),
    ("peso_kg", {"type": "int", "min": 1, "max": 500, "nullable": True}),
    ("altura_cm", {"type": "int", "min": 40, "max": 250, "nullable": True}),
    ("fumador", {"type": "enum", "values": ["no", "si", "exfumador"], "nullable": True}),
    ("embarazo", {"type": "enum", "values": ["si", "no", "na"], "nullable": True}),
    ("motivo_principal", {"type": "enum", "values": [
        "dolor_toracico", "dificultad_respiratoria", "fiebre", "dolor_abdominal",
        "traumatismo", "sintomas_neurologicos", "otro"], "nullable": False}),
    ("duracion_sintomas", {"type": "enum", "values": ["<24h", "1-3d", "4-7d", ">1sem"],
                           "nullable": False}),
    ("intensidad_dolor", {"type": "int", "min": 0, "max": 10, "nullable": False}),
    ("fiebre_subjetiva", {"type": "enum", "values": ["no", "leve", "alta"], "nullable": True}),
    ("dificultad_respiratoria_subjetiva", {"type": "enum",
                                           "values": ["no", "leve", "moderada", "grave"],
                                           "nullable": True}),
    ("tos", {"type": "enum", "values": ["no", "seca", "con_flema"], "nullable": True}),
    ("contacto_covid_reciente", {"type": "enum", "values": ["si", "no", "no_se"],
                                 "nullable": True}),
    ("hora_envio", {"type": "int", "min": 0, "max": 23, "nullable": False}),
]
FIELD_RULE_MAP = dict(FIELD_RULES)
INT_FIELDS = [name for name, rule in FIELD_RULES if rule["type"] == "int"]
ENUM_FIELDS = [name for name, rule in FIELD_RULES if rule["type"] == "enum"]

# Cross-field rules: SQL predicates over the form cells, all at severity warning.
# `inputs` lists the cells a rule reads; a rule with a missing input fails.
CROSS_FIELD_RULES = [
    {"name": "embarazo_consistente", "sql": "sexo <> 'F' OR embarazo IN ('si', 'no', 'na')",
     "inputs": ["sexo", "embarazo"], "severity": "warning"},
    {"name": "embarazo_masculino", "sql": "NOT (sexo = 'M' AND embarazo = 'si')",
     "inputs": ["sexo", "embarazo"], "severity": "warning"},
]

# Web-form defaults for absent or null optional fields.
WEB_FORM_DEFAULTS = {
    "fumador": "no",
    "embarazo": "na",
    "fiebre_subjetiva": "no",
    "dificultad_respiratoria_subjetiva": "no",
    "tos": "no",
    "contacto_covid_reciente": "no_se",
}

# Personal identifier column names (matched on the lower-cased column name).
IDENTIFIER_DENYLIST = [
    "nombre", "apellido", "apellidos", "name", "surname", "dni", "nie", "nif", "ssn", "email",
    "correo", "telefono", "telefono_movil", "phone", "mobile", "direccion", "address", "domicilio",
]

# Synonym maps used before scoring (keys are trimmed, lower-cased cells) and the
# fallback each field takes for unknown or missing values.
CATEGORY_SYNONYMS = {
    "sexo": ({"masculino": "M", "hombre": "M", "m": "M",
              "femenino": "F", "mujer": "F", "f": "F"}, "Otro"),
    "fumador": ({"no": "no", "si": "si", "sí": "si", "fumador": "si", "exfumador": "exfumador",
                 "ex-fumador": "exfumador", "ex fumador": "exfumador"}, "no"),
    "embarazo": ({"si": "si", "sí": "si", "no": "no", "na": "na"}, "na"),
    "motivo_principal": ({
        "dolor_toracico": "dolor_toracico", "dolor toracico": "dolor_toracico",
        "dolor torácico": "dolor_toracico",
        "dificultad_respiratoria": "dificultad_respiratoria",
        "dificultad respiratoria": "dificultad_respiratoria",
        "fiebre": "fiebre",
        "dolor_abdominal": "dolor_abdominal", "dolor abdominal": "dolor_abdominal",
        "traumatismo": "traumatismo",
        "sintomas_neurologicos": "sintomas_neurologicos",
        "sintomas neurologicos": "sintomas_neurologicos",
        "síntomas neurológicos": "sintomas_neurologicos",
        "otro": "otro"}, "otro"),
    "duracion_sintomas": ({
        "<24h": "<24h", "menos de 24h": "<24h", "menos de 24 h": "<24h",
        "1-3d": "1-3d", "1-3 días": "1-3d", "1-3 dias": "1-3d",
        "4-7d": "4-7d", "4-7 días": "4-7d", "4-7 dias": "4-7d",
        ">1sem": ">1sem", "más de 1 semana": ">1sem", "mas de 1 semana": ">1sem"}, "<24h"),
    "fiebre_subjetiva": ({"no": "no", "ninguna": "no", "leve": "leve", "alta": "alta"}, "no"),
    "dificultad_respiratoria_subjetiva": ({
        "no": "no", "ninguna": "no", "leve": "leve", "moderada": "moderada",
        "grave": "grave"}, "no"),
    "tos": ({"no": "no", "ninguna": "no", "seca": "seca", "con flema": "con_flema",
             "con_flema": "con_flema"}, "no"),
    "contacto_covid_reciente": ({
        "si": "si", "sí": "si", "no": "no", "no_se": "no_se", "no sé": "no_se",
        "no se": "no_se", "desconocido": "no_se"}, "no_se"),
}

# Further spellings that stand for one code when rejected lines are recovered.
RECOVERY_SYNONYMS = {
    "sexo": {"otros": "Otro", "na": "Otro"},
    "embarazo": {"n/a": "na", "no_aplica": "na", "no aplica": "na", "ninguno": "na", "ninguna": "na"},
}

# Chronic condition codes accepted in the cleaned list, and the "none" marker.
CHRONIC_ALLOWED = ["diabetes", "hipertension", "asma_epoc", "cardiopatia", "inmunosupresion",
                   "ninguna"]
CHRONIC_NONE = "ninguna"
# Accent folds applied to list items (precomposed characters only).
CHRONIC_FOLDS = [("hipertensión", "hipertension"), ("cardiopatía", "cardiopatia")]
CHRONIC_CONDITIONS = ["diabetes", "hipertension", "asma_epoc", "cardiopatia", "inmunosupresion"]

# Model-input defaults when a patient or episode value is null.
MODEL_INPUT_DEFAULTS = {
    "edad": 0, "sexo": "Otro", "fumador": "no", "embarazo": "na", "hora_envio": 0,
}

# Clamp ranges applied after defaults when coercing for the models.
CLAMPS = {"edad": (0, 120), "intensidad_dolor": (0, 10), "hora_envio": (0, 23)}

# Urgency classes, most severe first, and the map from probability keys.
TRIAGE_LABELS = ["Alta", "Media", "Baja"]
TRIAGE_SEVERITY_ASC = ["Baja", "Media", "Alta"]
TRIAGE_PROBABILITY_KEYS = {"alta": "Alta", "media": "Media", "baja": "Baja"}

# Suspected-condition labels in rule order (the last one is the fallback).
DISEASE_LABELS = [
    "cardiopatia_aguda_sospecha", "ictus_sospecha", "cefalea_migrana",
    "asma_epoc_exacerbacion", "covid_sospecha", "neumonia_sospecha", "apendicitis_sospecha",
    "gastroenteritis", "traumatismo", "gripe_resfriado", "inespecifico",
]

# Label-noise neighbours of each condition label.
DISEASE_NEIGHBOURS = {
    "cardiopatia_aguda_sospecha": ["inespecifico"],
    "ictus_sospecha": ["cefalea_migrana"],
    "cefalea_migrana": ["ictus_sospecha", "inespecifico"],
    "asma_epoc_exacerbacion": ["neumonia_sospecha"],
    "covid_sospecha": ["gripe_resfriado", "neumonia_sospecha"],
    "neumonia_sospecha": ["covid_sospecha", "gripe_resfriado"],
    "apendicitis_sospecha": ["gastroenteritis"],
    "gastroenteritis": ["apendicitis_sospecha", "inespecifico"],
    "traumatismo": ["inespecifico"],
    "gripe_resfriado": ["covid_sospecha", "neumonia_sospecha"],
    "inespecifico": DISEASE_LABELS[:-1],
}

# Decision thresholds.
TRIAGE_TIE_TOLERANCE = 1e-9
TRIAGE_LOW_CONFIDENCE = 0.50
DIFFERENTIAL_RATIO = 0.70
DIFFERENTIAL_MAX = 3
DIFFERENTIAL_LOW_CONFIDENCE = 0.40
MIN_CLASS_RECALL = 0.85

# Numeric model features, categorical model features and the multi-hot flags.
NUMERIC_FEATURES = ["edad", "peso_kg", "altura_cm", "intensidad_dolor", "hora_envio"]
CATEGORICAL_FEATURES = [
    "sexo", "fumador", "embarazo", "motivo_principal", "duracion_sintomas", "fiebre_subjetiva",
    "dificultad_respiratoria_subjetiva", "tos", "contacto_covid_reciente",
]
FLAG_FEATURES = ["has_" + c for c in CHRONIC_CONDITIONS]
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES + FLAG_FEATURES

# Events that close a run.
TERMINAL_EVENTS = ["pipeline.run.end", "pipeline.online.end", "pipeline.online.rejected"]

# Chest X-ray folders and the three labels they map to; severity order of the labels.
XRAY_CLASS_MAP = {
    "COVID": "COVID-19",
    "Normal": "Sana",
    "Lung_Opacity": "Neumonía",
    "Viral Pneumonia": "Neumonía",
}
XRAY_LABELS = ["Sana", "Neumonía", "COVID-19"]
XRAY_SEVERITY_ASC = ["Sana", "Neumonía", "COVID-19"]
XRAY_COVID_ALERT = 0.80
XRAY_LOW_CONFIDENCE = 0.50
XRAY_MIN_SIDE = 64
XRAY_MAX_BYTES = 10 * 1024 * 1024
# Per-channel normalisation of model inputs (RGB order).
XRAY_MEAN = (0.485, 0.456, 0.406)
XRAY_STD = (0.229, 0.224, 0.225)
XRAY_SIZE = 224

# Split fractions.
SPLIT_FRACTIONS = (0.70, 0.15)

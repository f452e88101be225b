"""Mappings from source vocabularies to target schema values. All keys are case-sensitive."""

PFAS = "PFAS"
BIOLOGICAL = "Biological"
# Fat-soluble substance groups, which are compared on a lipid-weight basis.
LIPOPHILIC_GROUPS = ("BFRs", "PCBs")

LIVER = "Liver"
MUSCLE = "Muscle"

NG_G_WET = "ng.g-1.ww-1"
NG_G_LIPID = "ng.g-1.lw-1"

# Parameter codes for a sample's fat and dry-weight percentages.
FAT_CODE = "CH12/68"
DRY_WEIGHT_CODE = "CH12/224"

# Sampling purposes other than regional monitoring.
EXCLUDED_PURPOSES = ("NMO", "SCREENING", "OVRIGT", "KO")

# Latin and English species names.
LATIN_SPECIES = {"Abborre": "Perca fluviatilis", "Tanglake": "Zoarces viviparus"}
ENGLISH_SPECIES = {"Abborre": "perch", "Tanglake": "eelpout"}

# Sex codes. U (undetermined) is a valid code that maps to null.
SEXES = {
    "M": "Male",
    "F": "Female",
    "X": "Mixed",
    "H": "Hermaphrodite",
    "I": "Immature",
    "U": None,
}

# Tissue names used by the service and in sheet headers.
SERVICE_ORGANS = {"LEVER": LIVER, "MUSKEL": MUSCLE}
HEADING_ORGANS = {"lever": LIVER, "muskel": MUSCLE}

# Sampling site types.
SITE_TYPES = {
    "PaverkadMiljo": "Impacted",
    "Ej_bedomd_okand": "Unknown",
    "Bakgrund": "Reference",
    "Punktkalla": "Point source",
    "LokalBakgrund": "Impacted background",
    "Industrihamn": "Industrial harbour",
}
BACKGROUND_SITE = "Bakgrund"
REFERENCE_SITE = SITE_TYPES[BACKGROUND_SITE]
IMPACTED_SITES = ("Impacted", "Point source", "Industrial harbour")

# Station names that are ambiguous without a town prefix.
STATION_ALIASES = {
    "Sa1": "Oxelosund_Sa1",
    "Da1": "Oxelosund_Da1",
    "Ha1": "Oxelosund_Ha1",
}

# Service units and their equivalent labels: tv, vv and lv are dry, wet and lipid weight.
UNITS = {
    "ug.g-1.tv-1": "ug.g-1.dw-1",
    "mg.kg-1.tv-1": "ug.g-1.dw-1",
    "ng.g-1.tv-1": "ng.g-1.dw-1",
    "ng.g-1.vv-1": "ng.g-1.ww-1",
    "ug.kg-1.vv-1": "ng.g-1.ww-1",
    "mg.kg-1.vv-1": "ug.g-1.ww-1",
    "pg.g-1.vv-1": "pg.g-1.ww-1",
    "mg.kg-1.lv-1": "ug.g-1.lw-1",
    "ug.g-1.lv-1": "ug.g-1.lw-1",
    "ng.g-1.lv-1": "ng.g-1.lw-1",
    "pg.g-1.lv-1": "pg.g-1.lw-1",
}
SERVICE_NG_G_WET = tuple(source for source, label in UNITS.items() if label == NG_G_WET)

# Qualifiers for results below the limit of quantification (LOQ) or detection (LOD).
LIMIT_LABELS = {"q": "<LOQ", "b": "<LOD", "Ja": ">LOD, <LOQ"}
QUANTIFIED_LABEL = ">LOQ"

# Units recognised in sheet headers, those treated as ng/g, and the unit label per weight basis.
# The µ is the micro sign, U+00B5.
HEADING_UNITS = ("mg/kg", "µg/kg", "ug/kg", "ng/g", "pg/g", "ng/kg")
HEADING_NG_G_UNITS = ("µg/kg", "ng/g")
HEADING_BASES = {"lipid": NG_G_LIPID, "vv": NG_G_WET}

# Analytes whose names differ between sheet headers and the lookup table.
ANALYTE_ALIASES = {"Kvicksilver (MB)": "Hg", "PFOS (MB)": "PFOS"}
# Chemical symbols whose casing is restored after uppercasing.
ELEMENT_SYMBOLS = {"HG": "Hg"}
# Congener number prefixes in sheet headers, mapped to those in the lookup table.
CONGENER_PREFIXES = {"PCB": "CB", "PBDE": "BDE"}

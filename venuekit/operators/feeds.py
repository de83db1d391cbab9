"""Names of the three room feeds and of their columns, as the files carry them."""

# Header feed: one line per room per file, in file order. The spelling of
# 'maxmumoccupancy' is the feed's own.
HEADER_COLUMNS = (
    "propertycode",
    "functionroomid",
    "abbreviation",
    "description",
    "functionroomname",
    "areainsquarefeet",
    "lengthinfeet",
    "widthinfeet",
    "areainsquaremeters",
    "lengthinmeters",
    "widthinmeters",
    "minimumoccupancy",
    "maxmumoccupancy",
    "optimaloccupancy",
    "status",
    "statuscode",
    "combinationfunctionroom",
    "shareable",
    "startdatetime",
    "enddatetime",
)

# Parts feed: one line per (combined room, base room).
PART_COLUMNS = ("propertycode", "functionroomid", "basefunctionroomid", "basefunctionroomname")

# Setups feed: one line per (room, seating setup).
SETUP_COLUMNS = (
    "propertycode",
    "functionroomid",
    "functionroomsetuptypename",
    "functionroomdescription",
    "setuptypecapacity",
)

# Landing metadata carried by every feed row.
LANDING_COLUMNS = ("feed_file", "extracted_at", "loaded_at")

# Columns that identify a room and are masked rather than stripped.
KEY_COLUMNS = ("functionroomid", "abbreviation")

TENANT = "propertycode"

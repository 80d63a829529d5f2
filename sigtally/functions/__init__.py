"""Column functions (Column -> Column), all JVM-side except protobuf decoding:
log tokenising (``attributes``), trimming (``text``), Java number grammar
(``numbers``), event times and window labels (``timefmt``), source-address
prefixes (``address``) and the protobuf wire format (``wire``)."""

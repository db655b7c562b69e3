-- Whether either of the non-empty keys sought_X and found_X contains the other.
(sought_ARG <> '' AND found_ARG <> ''
    AND (contains(sought_ARG, found_ARG) OR contains(found_ARG, sought_ARG)))

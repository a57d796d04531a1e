"""Phrases and notice templates used to detect public licenses."""

# Phrases matched as exact word sequences, mapped to their license labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Characteristic sentences from each license's notice or text, mapped to their license labels.
TEMPLATES = {
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "SPDX-License-Identifier: Apache-2.0": "apache-2",
    "GNU General Public License, version 2": "gpl-2",
    "SPDX-License-Identifier: GPL-2.0": "gpl-2",
    "GNU General Public License, version 3": "gpl-3",
    "SPDX-License-Identifier: GPL-3.0": "gpl-3",
    "GNU Lesser General Public License, version 2.1": "lgpl-2.1",
    "GNU Lesser General Public License, version 3": "lgpl-3",
    "GNU Affero General Public License, version 3": "agpl-3",
    "Permission is granted to copy, distribute and/or modify this document under the terms of "
    "the GNU Free Documentation License": "gfdl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted": "isc",
    "Distributed under the Boost Software License, Version 1.0": "bsl-1",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "CC0 1.0 Universal Public Domain Dedication": "cc0",
    "Creative Commons Attribution 4.0 International License": "cc-by",
    "Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Creative Commons Attribution-NoDerivatives 4.0 International License": "cc-by-nd",
    "Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "All rights reserved": "all-rights-reserved",
}

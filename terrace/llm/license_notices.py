"""Default phrases and templates for the license scan."""

# Maps each license name to its label. A name matches wherever its words appear consecutively.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Maps each label to single sentences from the license's standard notice and to its common short forms.
TEMPLATES = {
    "agpl": ["GNU Affero General Public License"],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
        "SPDX-License-Identifier: BSD Clause",
    ],
    "cc-by": ["Licensed under a Creative Commons Attribution International License"],
    "cc-by-nc": [
        "Licensed under CC BY-NC",
        "Creative Commons Attribution-NonCommercial",
    ],
    "cc-by-sa": ["Licensed under CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0 Universal Public Domain Dedication"],
    "gpl": [
        "Licensed under the GNU General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "lgpl": ["GNU Lesser General Public License"],
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}

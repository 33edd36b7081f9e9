"""Default license names and standard notices used by the license scan."""

# The most common license names, mapped to their labels.
LICENSE_NAMES = {
    "GNU General Public License": "gpl",
    "Apache License": "apache",
    "CC BY": "cc-by",
    "MIT License": "mit",
}

# Additional license names and rights statements, mapped to their labels.
ADDITIONAL_LICENSE_NAMES = {
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    "GNU Free Documentation License": "gfdl",
    "Mozilla Public License": "mpl",
    "Eclipse Public License": "epl",
    "BSD License": "bsd",
    "ISC License": "isc",
    "Creative Commons Attribution": "cc-by",
    "CC BY-SA": "cc-by-sa",
    "CC BY-ND": "cc-by-nd",
    "CC BY-NC": "cc-by-nc",
    "CC0 1.0": "cc0",
    "All rights reserved": "rights-reserved",
}

# The standard file header notice specified by each license, keyed by label.
LICENSE_NOTICES = {
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "apache": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "bsd": """
        Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "gpl": """
        This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    "lgpl": """
        This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU Lesser General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    "agpl": """
        This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU Affero General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    "mpl": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    "unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
        any means.""",
}

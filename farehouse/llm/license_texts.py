"""Default phrases and notice templates for licence detection."""

# Phrases that identify a licence wherever their words appear consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Common and publisher-recommended licence notices, mapped to their licence family.
TEMPLATES = {
    "All rights reserved.": "all-rights-reserved",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
    'on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.': "apache-2.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Licensed under CC BY-ND 4.0": "cc-by-nd",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 1.0 Universal Public Domain Dedication": "cc0",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl",
    "GNU General Public License, version 2": "gpl-2.0",
    "GNU General Public License, version 3": "gpl-3.0",
    "GNU Affero General Public License": "agpl",
    "GNU Lesser General Public License": "lgpl",
    "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
    "Documentation License": "gfdl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction': "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
    "This is free and unencumbered software released into the public domain.": "unlicense",
}

"""``python -m hedonic``: write the county tax-rate report table.

See :mod:`hedonic.plans.tax_report` for the options.
"""

from hedonic.plans.tax_report import main

if __name__ == "__main__":
    main()

"""Configuration shared by the call operators.

The company's own e-mail domain, the title prefix of account calls, the
incident pattern and the numeric thresholds are parameters; the defaults
describe the bundled call corpus.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CallConfig:
    # The company's own e-mail domain; every other domain is a customer.
    company_domain: str = "vendor.example"
    # Case-sensitive title prefix of account calls ("Acme / Customer - ...").
    account_prefix: str = "Acme /"
    # Case-sensitive, unanchored title search for incident calls.
    incident_pattern: str = "Detect Outage|INCIDENT:"
    # Days after the first incident call that the impact window covers.
    incident_window_days: int = 21
    # Staff talk share above t or below 1 - t marks a call as imbalanced.
    imbalance_threshold: float = 0.6
    # Accounts below this health score are at risk.
    at_risk_health: float = 50.0


DEFAULT_CONFIG = CallConfig()

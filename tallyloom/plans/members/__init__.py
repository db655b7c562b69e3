"""Member accounts: sign-ups, logins, administrator grants and password-reset codes."""

from tallyloom.plans.members.accounts import account_lookup, member_public_view
from tallyloom.plans.members.admins import (
    admin_account_upsert,
    run_admin_account_upsert,
)
from tallyloom.plans.members.registration import (
    member_registration,
    run_member_registration,
)
from tallyloom.plans.members.replay import (
    member_account_replay,
    run_member_account_replay,
)
from tallyloom.plans.members.reset_codes import (
    code_lifecycle,
    resend_cooldown,
    reset_code_audit,
    run_reset_code_audit,
)
from tallyloom.plans.members.reset_links import reset_link_audit, run_reset_link_audit

__all__ = [
    "account_lookup",
    "admin_account_upsert",
    "code_lifecycle",
    "member_account_replay",
    "member_public_view",
    "member_registration",
    "resend_cooldown",
    "reset_code_audit",
    "reset_link_audit",
    "run_admin_account_upsert",
    "run_member_account_replay",
    "run_member_registration",
    "run_reset_code_audit",
    "run_reset_link_audit",
]

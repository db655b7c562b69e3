SELECT member_id, username, coalesce(email, '') AS email,
       if(member_role = 'admin', 'admin', 'user') AS member_role,
       (email <> '') IS TRUE AS email_configured,
       (recovery_question <> '' AND recovery_hash <> '' AND recovery_salt <> '') IS TRUE
           AS recovery_configured
FROM members

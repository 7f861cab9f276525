-- The typed users table, as its loader converts raw records.
{typed_users}

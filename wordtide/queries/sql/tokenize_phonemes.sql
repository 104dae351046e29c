SELECT filename, pos, token FROM phone_tokens

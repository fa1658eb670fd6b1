SELECT id, name, city FROM ${valid_members} JOIN member_cities ON user_id = id
